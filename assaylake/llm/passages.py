"""Removing repeated word sequences with a count-min prefilter.

A window is a fixed number of consecutive words. A word goes if any window
that covers it also starts in a document with a smaller id, so the first copy
of every passage stays.

Most windows occur once, and grouping them all would move several times the
corpus. So the corpus is read twice. First, every task counts its windows in a
count-min sketch, and the merged sketch never counts a window too low. Then
only the windows that it takes for repeated are grouped exactly. A sketch that
is too small lets more windows through, but no repeated one is ever lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.llm.tables import by_merge, materialise, read_table
from assaylake.llm.words import hashed_windows, hashed_words, pieces, window_places

WINDOW_WORDS = 13
#: Counters of each of the two rows of the sketch: one for every two to four bytes of text, so
#: about one window in ten is taken for repeated by mistake, but no more than this. The sketch
#: that tasks receive has one bit for each, so at most 64 MB. Beyond one gigabyte of text
#: more windows pass, and beyond some ten gigabytes all are grouped.
MOST_COUNTERS = 1 << 28
#: Parts in which a row of the sketch is merged.
PARTS = 256
#: Windows that a task gathers before it hands them over.
GATHERED = 2_000_000


def _windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place in the text of every window."""
    words, bounds = hashed_words(texts)
    text, first = window_places(bounds, length)
    return hashed_windows(words, length)[first], text, first - bounds[:-1][text]


def _counters(hashes: np.ndarray, counters: int) -> list[np.ndarray]:
    """The counter of each window in both rows of the sketch."""
    least = np.uint64(counters - 1)
    return [(hashes & least).astype(np.uint32), (hashes >> np.uint64(34) & least).astype(np.uint32)]


def _packed(places: np.ndarray) -> bytes:
    """Sorted numbers as compressed steps, lowest bytes first."""
    steps = np.diff(places, prepend=np.uint32(0)).astype("<u4")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4")[:, 0], dtype=np.int64)


def _task_sketches(length: int, counters: int):
    """Sketch of the windows of one task: for each part the counters that were hit, at most twice each."""
    size = max(1, counters // PARTS)

    def handed_over(hashes: np.ndarray) -> pa.RecordBatch:
        parts, packed = [], []
        for row, hit in enumerate(_counters(hashes, counters)):
            hit.sort()
            hit = hit[np.concatenate((np.ones(min(2, len(hit)), bool), hit[2:] != hit[:-2]))]
            edges = np.searchsorted(hit, np.arange(0, counters + 1, size))
            for part in np.flatnonzero(np.diff(edges)):
                parts.append(row * PARTS + part)
                packed.append(_packed(hit[edges[part]:edges[part + 1]] - np.uint32(part * size)))
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary())], ["part", "hit"])

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for _, texts in pieces(batch["text"]):
                waiting.append(_windows(texts, length)[0])
                n += len(waiting[-1])
                if n >= GATHERED:
                    yield handed_over(np.concatenate(waiting))
                    waiting, n = [], 0
        if n:
            yield handed_over(np.concatenate(waiting))

    return sketches


def _merged_parts(counters: int):
    """Merge the sketches of all tasks, which arrive sorted by part: one bit for each counter that reached two."""
    size = max(1, counters // PARTS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, once, twice = None, None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(twice).tobytes()])],
                                              ["part", "twice"])

        for batch in batches:
            for number, packed in zip(batch["part"].to_pylist(), batch["hit"].to_pylist()):
                if number != part:
                    if part is not None:
                        yield finished()
                    part, once, twice = number, np.zeros(size, bool), np.zeros(size, bool)
                hit = _unpacked(packed)
                twice[hit[once[hit]]] = True
                twice[hit[1:][hit[1:] == hit[:-1]]] = True
                once[hit] = True
        if part is not None:
            yield finished()

    return merge


def repeated_counters(docs: DataFrame, length: int, counters: int) -> np.ndarray:
    """The merged sketch of a corpus: for each row and counter one bit, set if two windows or more hit it."""
    parts = (docs.select("text").mapInArrow(_task_sketches(length, counters), "part int, hit binary")
             .repartition("part").sortWithinPartitions("part")
             .mapInArrow(_merged_parts(counters), "part int, twice binary"))
    size = max(1, counters // PARTS)
    sketch = np.zeros((2 * PARTS, (size + 7) // 8), np.uint8)
    for row in parts.toLocalIterator():
        sketch[row["part"]] = np.frombuffer(row["twice"], np.uint8)
    return sketch


def _taken_for_repeated(hashes: np.ndarray, sketch: np.ndarray, counters: int) -> np.ndarray:
    """Places of the windows whose counters all reached two."""
    size = max(1, counters // PARTS)
    left = np.arange(len(hashes))
    for row, hit in enumerate(_counters(hashes, counters)):
        hit = hit[left]
        at = hit % size
        bits = sketch[row * PARTS + hit // size, at >> 3] >> (7 - (at & 7)).astype(np.uint8)
        left = left[(bits & 1).astype(bool)]
    return left


def _candidates(length: int, counters: int, shared):
    """Windows to be grouped, and the copies that a task can tell by itself.

    Of the documents of a task that hold a window, only the one with the
    smallest id can hold the first copy in the corpus. Its windows get their
    hash; what the other documents hold are later copies for certain, and
    neighbouring ones are put together, without a hash. So a passage that is
    everywhere gives few rows for each task. ``span`` holds the first place in
    its lower half and the number of windows in the upper one.
    """

    def resolved(hashes, ids, texts, places) -> pa.RecordBatch:
        order = np.lexsort((places, texts, ids, hashes))
        hashes, ids, texts, places = (x[order] for x in (hashes, ids, texts, places))
        new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        own = ids == ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        new[1:] |= (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1]) | (places[1:] != places[:-1])
        own_rows, later = np.flatnonzero(own & new), np.flatnonzero(~own & new)
        later = later[np.lexsort((places[later], texts[later], ids[later]))]
        i, t, p = ids[later], texts[later], places[later]
        begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(p)), bool),
                                                (i[1:] != i[:-1]) | (t[1:] != t[:-1]) | (p[1:] != p[:-1] + 1))))
        counts = np.diff(np.append(begins, len(p)))
        rows = np.concatenate((own_rows, later[begins]))
        spans = places[rows] + (np.concatenate((np.ones(len(own_rows), np.int64), counts)) << 32)
        known = np.arange(len(rows)) >= len(own_rows)
        by_text = np.lexsort((places[rows], texts[rows], ids[rows]))  # neighbours share most bytes when they are moved
        rows, spans, known = rows[by_text], spans[by_text], known[by_text]
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes[rows].view(np.int64), mask=known), pa.array(ids[rows]), pa.array(texts[rows]), pa.array(spans)],
            ["window", "doc_id", "content", "span"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            ids, contents = batch["doc_id"].to_numpy(), batch["content"].to_numpy()
            for start, texts in pieces(batch["text"]):
                hashes, text, place = _windows(texts, length)
                kept = _taken_for_repeated(hashes, shared.value, counters)
                text = text[kept] + start
                waiting.append((hashes[kept], ids[text], contents[text], place[kept]))
                n += len(kept)
                if n >= GATHERED // 2:
                    yield resolved(*map(np.concatenate, zip(*waiting)))
                    waiting, n = [], 0
        if n:
            yield resolved(*map(np.concatenate, zip(*waiting)))

    return candidates


def later_copies(docs: DataFrame, length: int = WINDOW_WORDS, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """Windows that also start in a document with a smaller id.

    Needs ``doc_id`` (a whole number) and ``text``. Returns ``doc_id``,
    ``content`` (hash of the text, to tell texts with the same id apart) and
    ``spans``, an array of runs of windows: the first word in the lower, the
    number of windows in the upper 32 bits.
    """
    rows = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("content"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(most_counters, 1 << max(16, int(size // 4).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_counters(rows, length, counters))
    found = rows.mapInArrow(_candidates(length, counters, shared), "window long, doc_id long, content long, span long")
    # Copies known as such need no comparison; they are spread out by themselves.
    known = F.col("window").isNull()
    same = Window.partitionBy(F.coalesce("window", F.xxhash64("doc_id", "content", "span")), known)
    return (found.withColumn("_later", known | (F.col("doc_id") > F.min("doc_id").over(same))).where("_later")
            .groupBy("doc_id", "content").agg(F.collect_set("span").alias("spans")))


def _without(length: int):
    """A column function: a text without the words of the given windows, and how many words it had and lost."""

    @F.pandas_udf("text string, n_words long, n_removed long")
    def shortened(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            words = (text or "").encode().split()
            kept = words
            if found is not None and len(found):
                found = np.asarray(found, np.int64)
                first = found & 0xFFFFFFFF
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + (found >> 32) + length - 1, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return shortened


def drop_repeated_words(docs: DataFrame, length: int = WINDOW_WORDS, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """Remove the words of every window that also starts in a document with a smaller id.

    ``text`` becomes the words that are left, joined by one blank; a null text
    becomes empty. Adds ``n_words`` (before) and ``n_removed``; columns of these
    names are replaced, all others stay. Windows are judged on the texts as
    given, not on what is left. Rows that share an id do not count as copies of
    each other. Rows without an id keep all their words and are no first copy.
    Texts shorter than a window stay whole; an empty table gives an empty one.
    """
    copies = materialise(later_copies(docs, length, most_counters), "later-copies").select(
        F.col("doc_id").alias("_copy_id"), F.col("content").alias("_copy_content"), "spans")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = (F.col("row.doc_id") == F.col("_copy_id")) & (F.xxhash64("row.text") == F.col("_copy_content"))
    new = rows.join(by_merge(copies), same, "left").select("row", _without(length)(F.col("row.text"), F.col("spans")).alias("new"))
    kept = [F.col(f"new.{c}" if c == "text" else f"row.`{c}`").alias(c)
            for c in docs.columns if c not in ("n_words", "n_removed")]
    return new.select(*kept, "new.n_words", "new.n_removed")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document before and after removal of repeated passages, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
