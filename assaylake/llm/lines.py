"""Removing repeated passages by overlapping three-line windows.

Every three consecutive non-blank lines form a window. A window that occurs
more than once in the corpus keeps its first occurrence, by document id and
position; the lines covered by later occurrences are removed. Since a removed
line always has an earlier copy, the first copy of every line stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.tables import by_merge, materialise, read_table

WINDOW_LINES = 3


def line_windows(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """One row per window: two hashes of its lines, its document, its first and last line (from 0)."""
    text_lines = F.split(F.col("text"), "\n", -1)
    numbered = F.transform(text_lines, lambda line, i: F.struct(F.trim(line).alias("line"), i.alias("at")))
    filled = F.filter(numbered, lambda x: x.line != "")
    starts = F.when(F.size("filled") >= lines, F.sequence(F.lit(0), F.size("filled") - lines))

    def window(i):
        members = [F.col("filled")[i + k] for k in range(lines)]
        content = [m["line"] for m in members]
        return F.struct(F.xxhash64(*content).alias("hash_a"), F.xxhash64(F.lit(1), *content).alias("hash_b"),
                        members[0]["at"].alias("start"), members[-1]["at"].alias("end"), i.alias("place"))

    return (docs.select("doc_id", filled.alias("filled"))
            .select("doc_id", F.explode(F.transform(starts, window)).alias("w")).select("doc_id", "w.*"))


def repeated_windows(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """Later occurrences of windows: document, first and last line.

    A window that overlaps its own first occurrence (a line repeated over and
    over) is no later occurrence.
    """
    windows = materialise(line_windows(docs, lines), "line-windows")
    first = materialise(
        windows.groupBy("hash_a", "hash_b")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("times"))
        .where("times > 1").drop("times"), "line-first")
    apart = ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("place") >= F.col("first.place") + lines)
    return windows.join(first, ["hash_a", "hash_b"]).where(apart).select("doc_id", "start", "end")


def drop_repeated_passages(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """Remove later copies of passages of three or more lines from ``text``.

    Adds ``lines_removed``. Other columns stay; an ``n_chars`` column is set to
    the new length where lines went. Lines are compared without leading and
    trailing blanks. Null texts stay null; texts of fewer than three non-blank
    lines stay as they are. Rows that repeat a document id count as one
    document and are treated alike. A text whose every line is a later copy
    becomes empty.
    """
    covered = (repeated_windows(docs, lines).groupBy("doc_id")
               .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))).alias("_covered")))
    covered = materialise(covered, "line-covered").withColumnRenamed("doc_id", "_doc_id")
    text_lines = F.split(F.col("text"), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(text_lines) - 1), F.col("_covered"))
    shortened = F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n")
    hit = F.col("_covered").isNotNull() & F.col("text").isNotNull()
    joined = (docs.drop("lines_removed").join(by_merge(covered), F.col("doc_id") == F.col("_doc_id"), "left")
              .withColumn("_lines", F.when(hit, text_lines))
              .withColumn("text", F.when(hit, shortened).otherwise(F.col("text")))
              .withColumn("lines_removed", F.when(hit, F.size("_covered")).otherwise(0)))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(hit, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return joined.drop("_doc_id", "_covered", "_lines")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus without later copies of repeated passages."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "text", "lines_removed")
