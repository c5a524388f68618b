"""Reading corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.session import fresh_work_dir

#: White space of the corpus jobs: blank, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet dataset of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and read it back.

    The copy cuts the lineage, survives lost executors, and gives the planner
    the true size of the data, so that only small tables are broadcast.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def count_words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def by_merge(df: DataFrame) -> DataFrame:
    """Join this table by merging, whatever its size.

    For joins of whole texts with a table that grows with them: their cost then
    grows in proportion, without a jump where the table outgrows a broadcast.
    """
    return df.hint("merge")
