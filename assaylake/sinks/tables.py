"""Writers: stage tables, versioned network snapshots and metric reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from assaylake.session import fresh_work_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write one stage as Parquet and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and read it back.

    The copy is computed once however often it is read, survives lost
    executors, and gives the planner the true size of the data.
    """
    path = write_table(df, fresh_work_dir(df.sparkSession, purpose))
    return df.sparkSession.read.schema(df.schema).parquet(path)


METRIC_REPORT = "model_name string, stage string, fold int, metric string, value double"


def write_metrics(report: DataFrame, path: str, model_name: str) -> str:
    """Append a long-form metric report (stage, fold, metric, value) of one
    model to the report table at ``path``, partitioned by model."""
    rows = report.select(F.lit(model_name).alias("model_name"), "stage",
                         F.col("fold").cast("int").alias("fold"), "metric",
                         F.col("value").cast("double").alias("value"))
    rows.write.mode("append").partitionBy("model_name").parquet(path)
    return path


def read_nonempty(spark: SparkSession, path: str, what: str) -> DataFrame:
    """Read a Parquet table, failing when it is missing, unreadable or empty."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"{what} is missing at {path}") from exc
    if df.isEmpty():
        raise ValueError(f"{what} at {path} is empty")
    return df


SNAPSHOT_KEYS = ["model_name", "strategy", "version"]
STRATEGIES = ("performance", "balanced")


def _table_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None where nothing was written yet; other read errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _latest_version(spark: SparkSession, path: str, model_name: str, strategy: str) -> int:
    existing = _table_if_there(spark, path)
    if existing is None:
        return 0
    mine = existing.where((F.col("model_name") == model_name) & (F.col("strategy") == strategy))
    return int(mine.agg(F.max("version")).first()[0] or 0)


def write_snapshot(spark: SparkSession, root: str, model_name: str, strategy: str,
                   nodes: DataFrame, edges: DataFrame) -> int:
    """Append nodes and edges as a new version for (model, strategy); older versions stay.

    A version counts only once it stands in the ``versions`` table, which is
    written last. A number that an interrupted write has used is not used again.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown sampling strategy {strategy!r}; use one of {STRATEGIES}")
    version = 1 + max(_latest_version(spark, f"{root}/{part}", model_name, strategy) for part in ("nodes", "edges"))
    tag = [F.lit(model_name).alias("model_name"), F.lit(strategy).alias("strategy"),
           F.lit(version).alias("version")]
    nodes.select("*", *tag).write.mode("append").partitionBy(*SNAPSHOT_KEYS).parquet(f"{root}/nodes")
    edges.select("*", *tag).write.mode("append").partitionBy(*SNAPSHOT_KEYS).parquet(f"{root}/edges")
    spark.range(1).select(*tag).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def load_snapshot(spark: SparkSession, root: str, model_name: str, strategy: str,
                  part: str = "edges", version: int | None = None) -> DataFrame:
    """Load one part of the latest (or a given) snapshot version; missing or empty is an error."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown sampling strategy {strategy!r}; use one of {STRATEGIES}")
    table = read_nonempty(spark, f"{root}/{part}", f"snapshot {part}")
    mine = table.where((F.col("model_name") == model_name) & (F.col("strategy") == strategy))
    version = version or _latest_version(spark, f"{root}/versions", model_name, strategy)
    if not version:
        raise FileNotFoundError(f"no snapshot for model {model_name!r} and strategy {strategy!r}")
    out = mine.where(F.col("version") == version)
    if out.isEmpty():
        raise ValueError(f"snapshot version {version} of {model_name!r}/{strategy!r} is empty")
    return out
