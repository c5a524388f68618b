"""Readers for exported files: indexed CSV reports, headerless tab-separated
structure files, wide 0/1 fingerprint matrices and optimiser result sets.

Every reader takes an explicit schema, so large folders are not scanned to
infer one and the column types are fixed whatever the file holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Result sets of an optimiser replay that a network can be built from.
NETWORK_TYPES = {"optima": "local_optima", "optimized": "optimized"}


def read_indexed_csv(spark: SparkSession, path: str, schema: T.StructType,
                     index_col: str = "ord") -> DataFrame:
    """CSV with a header whose first column is an unnamed row index.

    The index records the original row order; it is read as ``index_col``
    (long) ahead of the declared columns.
    """
    full = T.StructType([T.StructField(index_col, T.LongType()), *schema.fields])
    return spark.read.option("header", "true").schema(full).csv(path)


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Saved records: CSV with a header, whose columns are found by name.

    Text comes back exactly as saved, blanks, quotes and line breaks included; an empty field
    is null and a quoted empty one is empty text. Columns that the header has
    beyond ``schema``, such as a row index, are left out; missing ones are an error.
    """
    never = "\u0000"  # stands for null, so that quoted empty text is not taken for it
    rows = spark.read.options(header=True, escape='"', nullValue=never, multiLine=True).csv(path)
    missing = [c for c in schema.names if c not in rows.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_fingerprint_csv(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """molecule_id and on-bit positions from a wide CSV with a Name column and a 0/1 column per bit."""
    wide = spark.read.option("header", "true").csv(path)
    return wide_to_on_bits(wide, "Name", prefix).withColumnRenamed("id", "molecule_id")


def read_lane_files(spark: SparkSession, path: str) -> DataFrame:
    """Start states of optimiser lanes: one file per run below ``run_id=N`` folders, one line per lane.

    A line holds structure and score with a tab between them, and its place in
    the file is the lane. A file is as long as its run has lanes, so it is read whole.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.col("run_id").cast("long").alias("run_id"),
                         F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("lane", "line"))
    return lines.select("run_id", "lane", F.substring_index("line", "\t", 1).alias("base_smiles"),
                        F.substring_index("line", "\t", -1).cast("double").alias("base_score"))


def read_headerless_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Tab-separated file without header, columns named by ``schema``."""
    return spark.read.option("sep", "\t").option("header", "false").schema(schema).csv(path)


def wide_to_on_bits(wide: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """A wide 0/1 matrix (one column per bit, named prefix + position) as
    (id, sorted on-bit positions); the id column is dropped from the bits."""
    bits = sorted((int(c[len(prefix):]), c) for c in wide.columns
                  if c.startswith(prefix) and c[len(prefix):].isdigit())
    if not bits:
        raise ValueError(f"no column starts with {prefix!r}")
    on = F.array(*[F.when(F.col(f"`{c}`") > 0, F.lit(i)) for i, c in bits])
    return wide.select(F.col(id_col).alias("id"), F.array_compact(on).alias("on_bits"))


def load_result_set(results: DataFrame, network_type: str) -> DataFrame:
    """Nodes of one optimiser result set: node_id (structure), pic50, ord.

    ``results`` are replay rows (run_id, kind, lane, iteration, smiles,
    score); ``network_type`` is optima or optimized. ord numbers the rows in
    (run_id, iteration, lane) order. Unknown types and empty sets are errors.
    """
    if network_type not in NETWORK_TYPES:
        raise ValueError(f"network type must be one of {sorted(NETWORK_TYPES)}, not {network_type!r}")
    rows = results.where(F.col("kind") == F.lit(NETWORK_TYPES[network_type]))
    if rows.isEmpty():
        raise ValueError(f"the {network_type} result set is empty")
    from assaylake.operators import ranking
    keyed = rows.select("run_id", "iteration", "lane", F.col("smiles").alias("node_id"),
                        F.col("score").alias("pic50"))
    numbered = ranking.global_row_number(keyed, [], "run_id", ["iteration", "lane", "node_id"], name="ord")
    return numbered.select("node_id", "pic50", (F.col("ord") - 1).alias("ord"))
