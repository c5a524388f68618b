"""Explicit schemas of the compound-potency tables and their Parquet readers.

Reading with a declared schema avoids schema inference over large folders and
lets Catalyst push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "assay_targets": T.StructType([
        T.StructField("target_id", T.StringType(), False),
        T.StructField("pref_name", T.StringType(), False),
        T.StructField("target_type", T.StringType()),
        T.StructField("organism", T.StringType()),
        T.StructField("listed_at", TS, False),
    ]),
    "activities": T.StructType([
        T.StructField("activity_id", T.LongType(), False),
        T.StructField("target_id", T.StringType(), False),
        T.StructField("molecule_id", T.StringType(), False),
        T.StructField("canonical_smiles", T.StringType()),
        T.StructField("standard_type", T.StringType(), False),
        T.StructField("standard_relation", T.StringType()),
        T.StructField("standard_value", T.StringType()),
        T.StructField("standard_units", T.StringType()),
        T.StructField("assay_id", T.LongType(), False),
        T.StructField("recorded_at", TS, False),
        T.StructField("loaded_at", TS, False),
    ]),
    "molecules": T.StructType([
        T.StructField("molecule_id", T.StringType(), False),
        T.StructField("canonical_smiles", T.StringType(), False),
        T.StructField("mw", T.DoubleType()),
        T.StructField("logp", T.DoubleType()),
        T.StructField("num_h_donors", T.DoubleType()),
        T.StructField("num_h_acceptors", T.DoubleType()),
        T.StructField("registered_at", TS, False),
    ]),
    "fingerprints": T.StructType([
        T.StructField("molecule_id", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("n_bits", T.IntegerType(), False),
        T.StructField("on_bits", T.ArrayType(T.IntegerType()), False),
        T.StructField("computed_at", TS, False),
    ]),
    "molecule_lines": T.StructType([
        T.StructField("file_id", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]),
    "scored_compounds": T.StructType([
        T.StructField("score_id", T.LongType(), False),
        T.StructField("model_name", T.StringType(), False),
        T.StructField("molecule_id", T.StringType()),
        T.StructField("smiles", T.StringType(), False),
        T.StructField("pic50", T.DoubleType()),
        T.StructField("scored_at", TS, False),
    ]),
    "optimiser_runs": T.StructType([
        T.StructField("run_id", T.LongType(), False),
        T.StructField("model_name", T.StringType(), False),
        T.StructField("start_smiles", T.StringType(), False),
        T.StructField("start_score", T.DoubleType(), False),
        T.StructField("lanes", T.IntegerType(), False),
        T.StructField("iterations", T.IntegerType(), False),
        T.StructField("started_at", TS, False),
    ]),
    "proposals": T.StructType([
        T.StructField("run_id", T.LongType(), False),
        T.StructField("lane", T.IntegerType(), False),
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("smiles", T.StringType(), False),
        T.StructField("score", T.DoubleType()),
        T.StructField("rules_passed", T.IntegerType()),
        T.StructField("proposed_at", TS, False),
    ]),
    "model_features": T.StructType([
        T.StructField("model_name", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("pos", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
    ]),
    "edit_fragments": T.StructType([
        T.StructField("kind", T.StringType(), False),
        T.StructField("pos", T.IntegerType(), False),
        T.StructField("fragment", T.StringType(), False),
    ]),
    "structure_fingerprints": T.StructType([
        T.StructField("smiles", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("on_bits", T.ArrayType(T.IntegerType())),
    ]),
    "stored_models": T.StructType([
        T.StructField("model_name", T.StringType(), False),
        T.StructField("target_id", T.StringType()),
        T.StructField("kind", T.StringType(), False),
        T.StructField("intercept", T.DoubleType(), False),
        T.StructField("trained_at", TS),
    ]),
    "model_members": T.StructType([
        T.StructField("model_name", T.StringType(), False),
        T.StructField("member", T.StringType(), False),
        T.StructField("weight", T.DoubleType(), False),
        T.StructField("base_score", T.DoubleType(), False),
    ]),
    "model_leaves": T.StructType([
        T.StructField("model_name", T.StringType(), False),
        T.StructField("member", T.StringType(), False),
        T.StructField("tree", T.IntegerType(), False),
        T.StructField("leaf", T.IntegerType(), False),
        T.StructField("on_pos", T.ArrayType(T.IntegerType())),
        T.StructField("off_pos", T.ArrayType(T.IntegerType())),
        T.StructField("value", T.DoubleType(), False),
    ]),
}

TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (one Parquet dataset each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_nullable(schema))
    return reader.parquet(table_path(root, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of table ``name`` at ``path`` as a stream."""
    reader = spark.readStream.schema(_nullable(SCHEMAS[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _nullable(schema: T.StructType) -> T.StructType:
    # Parquet readers treat every column as nullable; the declared
    # non-null markers above document the table promises.
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


class Tables:
    """Lazy accessor for the tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
