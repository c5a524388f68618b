"""Streaming jobs: results kept current while deliveries arrive.

Each job reads a folder of Parquet delivery files with Structured Streaming and
appends what it needs of them to a Parquet table. Spark's file sink records every
finished batch with the table, so a job that stops and starts again from its
checkpoint neither loses nor doubles rows. The current state is an aggregation
over the appended rows; it does not depend on the order or size of deliveries, and
repeated rows change nothing. ``availableNow`` runs process what has arrived and
stop; a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions import values as V
from assaylake.operators import curation as C
from assaylake.operators import nodes as N
from assaylake.operators import replay as R
from assaylake.sources.tables import read_stream


def append_deliveries(rows: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append the rows of a stream to the table at ``target`` and return all that it holds."""
    query = (rows.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def ingest_activities(spark: SparkSession, deliveries: str, target: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Current activities: of each activity the delivery with the greatest loaded_at."""
    arrived = read_stream(spark, deliveries, "activities", files_per_batch)
    return C.current_activities(append_deliveries(arrived, target, checkpoint))


def curated_rows(activities: DataFrame) -> DataFrame:
    """Curation of each delivered row on its own, with ``keep`` false for rows
    that curation drops (not IC50, no number, intermediate). A dropped row is
    kept as a marker so that a correction can remove an earlier curated row."""
    value = V.parsed_value(F.col("standard_value"))
    cls = V.activity_class(value)
    keep = (V.is_ic50(F.col("standard_type")) & value.isNotNull() & (cls != F.lit("intermediate")))
    return activities.select(
        "activity_id", "loaded_at", "target_id", "molecule_id", "canonical_smiles",
        F.when(keep, cls).alias("bioactivity_class"),
        F.when(keep, V.pic50(V.capped_value(value))).alias("pic50"),
        F.coalesce(keep, F.lit(False)).alias("keep"))


def stream_curated_potency(spark: SparkSession, deliveries: str, target: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Curated potency of all targets, kept current from an activity stream.

    Curation is a function of one row, so it is done once, on arrival; the
    latest delivery of each activity decides its curated row.
    """
    arrived = read_stream(spark, deliveries, "activities", files_per_batch)
    rows = append_deliveries(curated_rows(arrived), target, checkpoint)
    rest = [c for c in rows.columns if c not in ("activity_id", "loaded_at")]
    latest = rows.groupBy("activity_id").agg(F.max(F.struct("loaded_at", *rest)).alias("row"))
    return latest.where("row.keep").select("activity_id", *[f"row.{c}" for c in rest if c != "keep"])


def stream_node_upsert(spark: SparkSession, deliveries: str, target: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """One node per model and structure, kept current from a prediction stream."""
    arrived = read_stream(spark, deliveries, "scored_compounds", files_per_batch)
    rows = arrived.where("pic50 is not null").select("model_name", "smiles", "scored_at", "score_id", "pic50")
    return N.upsert_nodes(append_deliveries(rows, target, checkpoint)).select("model_name", "node_id", "pic50", "ord")


def stream_proposal_replay(spark: SparkSession, runs: DataFrame, deliveries: str, target: str, checkpoint: str,
                           files_per_batch: int | None = None,
                           policy: R.AcceptancePolicy = R.AcceptancePolicy()) -> DataFrame:
    """Results of the lane policy over all proposals that have arrived.

    A late proposal takes its place in the order of iterations, so lanes are
    replayed from their start; a lane holds at most the run's planned iterations.
    """
    arrived = read_stream(spark, deliveries, "proposals", files_per_batch)
    rows = arrived.select("run_id", "lane", "iteration", "smiles", "score", "rules_passed")
    return R.replay_optimiser_runs(runs, append_deliveries(rows, target, checkpoint), policy).select(
        "run_id", "kind", "lane", "iteration", "smiles", "score")
