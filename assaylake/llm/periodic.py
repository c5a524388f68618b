"""Runs of words that repeat with a short period, such as a phrase said over and over.

Two places of a text belong together at a level if the words from there on
agree for at least that many words. All places are sorted by the words that
follow them; then neighbours are united by falling agreement, as in Kruskal's
algorithm, with the places of each set kept in order. When two places become
neighbours within a set and lie no farther apart than they agree, the stretch
between them repeats: they start a run, whose period is their distance.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.words import followed, hashed_windows, hashed_words, pieces, window_places

#: Least length of a run in words, and how often its period must fit into it.
LEAST_WORDS = 24
LEAST_PERIODS = 3

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def least_agreement(least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> int:
    """Words in which the first two periods of any run agree at least."""
    short = least_words // least_periods
    return min(least_words - short, (least_periods - 1) * (short + 1))


def suffix_agreement(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places sorted by the words that follow, and in how many words each agrees with the next one.

    Places are ranked by their first 1, 2, 4, ... words until all ranks differ.
    """
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max() < n - 1:
        reach = 1 << len(ranks) - 1
        behind = np.zeros(n, np.int64)
        behind[:-reach] = ranks[-1][reach:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + behind, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(ranks))):
        inside = np.flatnonzero(np.maximum(left, right) < n)
        equal = inside[ranks[level][left[inside]] == ranks[level][right[inside]]]
        left[equal] += 1 << level
        right[equal] += 1 << level
    return order, left - order[:-1]


def runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of a text, given by hashes of its words: start, length and period, in this order.

    A run has ``least_words`` words and ``least_periods`` times its smallest
    period at least, and no neighbouring word continues it.
    """
    order, agreement = suffix_agreement(words)
    edges = np.flatnonzero(agreement >= least_agreement(least_words, least_periods))
    edges = edges[np.argsort(-agreement[edges], kind="stable")]
    root: dict[int, int] = {}
    places: dict[int, list[int]] = {}

    def find(i: int) -> int:
        while (up := root.get(i, i)) != i:
            root[i] = i = root.get(up, up)
        return i

    found = []
    for edge, level in zip(edges.tolist(), agreement[edges].tolist()):
        one, other = find(edge), find(edge + 1)
        small, large = places.pop(one, None) or [int(order[one])], places.pop(other, None) or [int(order[other])]
        if len(small) > len(large):
            small, large = large, small
        for i, place in enumerate(small):
            at = bisect_left(large, place)
            if at and (i == 0 or small[i - 1] < large[at - 1]):
                found.append((large[at - 1], place, level))
            if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
                found.append((place, large[at], level))
        for place in small:
            insort(large, place)
        root[one] = other
        places[other] = large
    return sorted((first, level + second - first, second - first) for first, second, level in found
                  if second - first <= level
                  and level + second - first >= max(least_words, least_periods * (second - first))
                  and (first == 0 or words[first - 1] != words[second - 1]))


def runs_of_texts(texts: pa.Array, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> dict[int, list]:
    """The runs of each text that has any, by its place in the array.

    Only texts in which some stretch of words occurs twice can have a run; the
    stretch is as long as the first two periods of a run agree at least.
    """
    words, bounds = hashed_words(texts)
    length = least_agreement(least_words, least_periods)
    text, first = window_places(bounds, length)
    stretches = followed(hashed_windows(words, length)[first], text.astype(np.uint64))
    order = np.argsort(stretches)
    again = order[1:][stretches[order[1:]] == stretches[order[:-1]]]
    found = {int(t): runs(words[bounds[t]:bounds[t + 1]], least_words, least_periods) for t in np.unique(text[again])}
    return {t: r for t, r in found.items() if r}


def collapsed(text: str | None, found: list[tuple[int, int, int]]) -> str:
    """The words of a text joined by one blank, with only the first period left of every run."""
    words = (text or "").encode().split()
    if found:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(text: Column, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> Column:
    """The runs of a text column (``runs``) and the text with only the first period of each (``collapsed``)."""

    def of_piece(texts: pa.Array) -> pa.StructArray:
        by_text = runs_of_texts(texts, least_words, least_periods)
        listed = [by_text.get(i, []) for i in range(len(texts))]
        columns = np.array([r for of_text in listed for r in of_text], np.int64).reshape(-1, 3).T
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in listed]))).astype(np.int32)
        arrays = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
            [pa.array(np.ascontiguousarray(c)) for c in columns], ["start", "length", "period"]))
        left = pa.array([collapsed(t.as_py(), r) for t, r in zip(texts, listed)], pa.string())
        return pa.StructArray.from_arrays([arrays, left], ["runs", "collapsed"])

    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([of_piece(piece) for _, piece in pieces(texts)] or [of_piece(texts)])

    return found(text)


def find_periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to the documents; columns of these names are replaced, all others stay.

    Whole texts are searched, each by itself, so repeated rows are treated
    alike. Null texts, empty ones and those without a run have an empty list.
    ``collapsed`` holds the words that are left, joined by one blank, and is
    never null. An empty table gives an empty one.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       periodic_runs(F.col("text"), least_words, least_periods).alias("found"))
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("runs", "collapsed")]
    return rows.select(*kept, "found.runs", "found.collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its most often repeated one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is a thousand times length over period, rounded down. Of
    equal ones the run that starts first counts, then that with the smaller period.
    """
    found = find_periodic_runs(docs.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    length, period = F.col("best.length"), -F.col("best.period")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
