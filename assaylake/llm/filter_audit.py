"""What each quality filter removes, for every order in which filters can run.

A document that fails several filters is removed by whichever comes first, so
the yield of a filter depends on its place. Every task sorts its documents by
part and id and keeps, for each filter, the sorted list of failing documents
(a posting list). The lists of a set of filters are merged into their union;
the documents outside it are what these filters leave. The sizes of all ranges
add up, and every figure for every order is a difference of such sums.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.llm.tables import materialise, read_table

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SPECIAL = r"[#$%&*|]"

_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)


def absent(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted ids that are not among the sorted others.

    The ids of the shorter list are looked up in the longer one, each search
    starting from the place of the last, so long stretches without a hit are
    jumped over.
    """
    if len(ids) <= len(others):
        at = np.searchsorted(others, ids)
        return ids[others[np.minimum(at, len(others) - 1)] != ids] if len(others) else ids
    at = np.searchsorted(ids, others)
    hit = at < len(ids)
    hit[hit] = ids[at[hit]] == others[hit]
    return np.delete(ids, at[hit])


def union(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Both sorted lists as one, every id once."""
    short, long = sorted((ids, others), key=len)
    new = absent(short, long)
    return np.insert(long, np.searchsorted(long, new), new)


def left_by_filters(failing: list[np.ndarray], counted: list[np.ndarray]) -> np.ndarray:
    """For every set of filters, how many ids of each counted list fail none of them.

    ``failing`` has one sorted list for each filter. Sets are numbered by
    their bits: set 5 holds the filters 0 and 2.
    """
    unions = [np.zeros(0, np.int64)]
    for chosen in range(1, 1 << len(failing)):
        last = chosen.bit_length() - 1
        unions.append(union(unions[chosen ^ 1 << last], failing[last]))
    return np.array([[len(absent(ids, failed)) for ids in counted] for failed in unions])


def _count_ranges(filters: int, marks: int):
    """Counts for the documents of a task, which come sorted by part and id: one range for each batch and part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            code = parts.indices.to_numpy()
            failed, marked = batch["failed"].to_numpy(), batch["marked"].to_numpy()
            edges = np.flatnonzero(np.diff(code, prepend=-1, append=-1))
            names, counts = [], []
            for start, end in zip(edges[:-1], edges[1:]):
                ids = np.arange(start, end)
                failing = [ids[failed[start:end] >> f & 1 == 1] for f in range(filters)]
                counts.append(left_by_filters(failing, [ids, *(ids[marked[start:end] >> m & 1 == 1] for m in range(marks))]))
                names += [parts.dictionary[int(code[start])]] * (1 << filters)
            if names:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(np.tile(np.arange(1 << filters, dtype=np.int32), len(counts))),
                     *(pa.array(x) for x in np.concatenate(counts).T.astype(np.int64))],
                    ["part", "filters", "left", *(f"left_{m}" for m in range(marks))])

    return count


def _bits(conditions: list[Column]) -> Column:
    """One bit for each condition that holds."""
    total = F.lit(0)
    for i, condition in enumerate(conditions):
        total = total + F.when(condition, 1 << i).otherwise(0)
    return total.cast("int")


def audit_filters(docs: DataFrame, part: str, filters: dict[str, Column], marks: dict[str, Column]) -> DataFrame:
    """Yield of every filter at every place of every order, for each part of the documents.

    ``filters`` gives for each letter the condition under which a document
    fails; ``marks`` names kinds of documents whose losses are counted. Needs
    ``doc_id``. Every row counts as a document, repeated ones too. A null part
    counts as the empty one; a condition that is null does not hold. An empty
    table gives an empty result. The result has a row for each part, order and
    step, so the filters should be few: five have 120 orders.

    ``kept`` and ``removed`` hold after and at the step, ``redundant`` counts
    failing documents that earlier steps removed, ``unique_fails`` those that
    fail this filter only, ``<mark>_lost`` marked documents removed at the
    step, and ``shapley`` what the filter removes, summed over all orders.
    """
    rows = docs.select(F.coalesce(F.col(part), F.lit("")).alias("part"), "doc_id",
                       _bits(list(filters.values())).alias("failed"), _bits(list(marks.values())).alias("marked"))
    sums = ["left", *(f"left_{m}" for m in range(len(marks)))]
    counted = (rows.sortWithinPartitions("part", "doc_id").select("part", "failed", "marked")
               .mapInArrow(_count_ranges(len(filters), len(marks)),
                           "part string, filters int, " + ", ".join(f"{c} long" for c in sums)))
    totals = (counted.groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in sums])
              .groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("filters", F.struct(*sums)))).alias("of")))
    steps = [{"filter_order": "".join(order), "step": i + 1, "filter": 1 << list(filters).index(order[i]),
              "before": sum(1 << list(filters).index(f) for f in order[:i])}
             for order in permutations(filters) for i in range(len(order))]
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,filter:int,before:int>>")
    every = (1 << len(filters)) - 1
    at = totals.select("part", "of", F.explode(listed).alias("s")).select("part", "of", "s.*")

    def left(chosen, what: str = "left") -> Column:
        return F.col("of")[chosen][what]

    after = F.col("before") + F.col("filter")
    removed = left(F.col("before")) - left(after)
    lost = [(left(F.col("before"), f"left_{m}") - left(after, f"left_{m}")).alias(f"{name}_lost")
            for m, name in enumerate(marks)]
    return at.select(
        "part", "filter_order", "step", left(after).alias("kept"), removed.alias("removed"),
        (left(F.lit(0)) - left(F.col("filter")) - removed).alias("redundant"),
        (left(F.lit(every) - F.col("filter")) - left(F.lit(every))).alias("unique_fails"), *lost,
        F.sum(removed).over(Window.partitionBy("part", "filter")).alias("shapley"))


def text_counts(text: Column) -> Column:
    """Words, different words and letters A to Z of a text column."""

    @F.pandas_udf("words long, distinct_words long, capitals long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            data = text.encode()
            words = data.split()
            rows.append((len(words), len(set(words)), len(data.translate(None, _NOT_CAPITALS))))
        return pd.DataFrame(rows, columns=["words", "distinct_words", "capitals"])

    return counts(text)


def with_text_checks(docs: DataFrame) -> DataFrame:
    """Documents with what the quality filters look at, without their texts.

    Returns ``doc_id``, ``source``, ``n`` (counts of the text), ``chars``,
    ``special`` and ``copy``: whether a document with a smaller id has the same
    text. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialise(docs.select(
        "doc_id", "source", text_counts(text).alias("n"), F.char_length(text).alias("chars"),
        text.rlike(SPECIAL).alias("special"), F.xxhash64(text).alias("hash_a"), F.xxhash64(F.lit(1), text).alias("hash_b")),
        "text-checks")
    first = (rows.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("times"))
             .where("times > 1").drop("times"))
    return (rows.join(materialise(first, "first-copies"), ["hash_a", "hash_b"], "left")
            .withColumn("copy", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)))
            .drop("hash_a", "hash_b", "first_id"))


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction of five quality filters on the corpus, for each source.

    A: short texts, B: repetitive wording, C: many capitals, D: special
    characters, E: copies of earlier documents. Losses are counted for
    documents labelled as good and as toxic.
    """
    labels = (read_table(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic")))
    docs = with_text_checks(read_table(spark, folder, "documents")).join(materialise(labels, "label-marks"), "doc_id", "left")
    words = F.col("n.words")
    return audit_filters(docs, "source", {
        "A": words < LEAST_WORDS,
        "B": 100 * F.col("n.distinct_words") < LEAST_DISTINCT_PERCENT * words,
        "C": 100 * F.col("n.capitals") > MOST_CAPITALS_PERCENT * F.col("chars"),
        "D": F.col("special"),
        "E": F.col("copy"),
    }, {"good": F.col("is_good"), "toxic": F.col("is_toxic")})
