"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, the majority over the hashes of all
word shingles. Documents whose fingerprints differ in few bits are linked.

The link search embeds each fingerprint as the bit counts of its two-bit
segments. The Manhattan distance of two such vectors never exceeds the number
of differing bits, so linked fingerprints lie close together. The 32
coordinates are dealt into ``BANDS`` bands; within a distance of
``max_bits`` at least ``BANDS - max_bits`` bands agree in every coordinate, so
each choice of that many bands is one grid whose cells bring all links
together. Inside a cell, pairs beyond the Manhattan distance are passed over
and the rest is checked on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.cells import Near, links_in_cells
from assaylake.llm.components import connected_components
from assaylake.llm.tables import by_merge, materialise, read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Bands of coordinates. More bands than this make more but smaller grid cells.
BANDS = 6
#: Fingerprints of a grid cell that are compared in one go.
BLOCK = 2048

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_PAIRS = 0x5555555555555555


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text; 0 when it has no word.

    A-Z count as a-z, words are separated by ASCII white space, and repeated
    shingles count as often as they occur. A text shorter than one shingle is
    a single shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shift = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - shift].tolist(), ends[shift:].tolist())),
        np.uint64, len(words) - shift)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].astype(">u8").view(np.uint8)
        votes += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.fromiter((text_fingerprint(t, shingle_words) for t in batch),
                                        np.uint64, len(batch)).view(np.int64))

    return fingerprints(text)


def grid_cells(fingerprints: DataFrame, max_bits: int = MAX_BITS, bands: int = BANDS) -> DataFrame:
    """One row per fingerprint and grid: the cell (``cell``) and the fingerprint (``bits``)."""
    if bands <= max_bits:
        raise ValueError("more bands than differing bits are needed")
    bits = F.col("bits")
    # Two-bit counts of all 32 segments at once: 00, 01 and 10 stand for 0, 1 and 2 set bits.
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(_PAIRS))
    low = bits.bitwiseAND(F.lit(_PAIRS))
    counts = high.bitwiseXOR(low).bitwiseOR(F.shiftleft(high.bitwiseAND(low), 1))
    masks = []
    for chosen in combinations(range(bands), bands - max_bits):
        mask = sum(3 << 2 * s for s in range(32) if s % bands in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    cells = F.array(*[F.xxhash64(F.lit(i), F.col("_counts").bitwiseAND(F.lit(m).cast("long")))
                      for i, m in enumerate(masks)])
    return (fingerprints.select(bits.alias("bits"), counts.alias("_counts"))
            .select(F.explode(cells).alias("cell"), "bits"))


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a`` > ``b``) that connect distinct fingerprints just as all pairs within ``max_bits`` do."""

    def near(batch: pa.Table) -> Near:
        bits = batch["bits"].to_numpy().view(np.uint64)
        ones = np.bitwise_count(bits).astype(np.int16)

        def within(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            found = np.abs(ones[left] - ones[right]) <= max_bits  # Manhattan distance is no less
            found[found] = np.bitwise_count(bits[left[found]] ^ bits[right[found]]) <= max_bits
            return found

        return within

    return links_in_cells(materialise(grid_cells(fingerprints, max_bits), "simhash-cells"), "bits", near, BLOCK)


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_bits`` differing bits, the document's own included. Texts
    without words (null, empty, white space) have fingerprint 0 and are
    compared like any other. Repeated rows share their group; an empty table
    gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    prints = materialise(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("bits")),
                         "simhash-fingerprints")
    return (prints.join(_groups(prints, max_bits), "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Group of every distinct fingerprint (``bits``): ``component`` and its smallest document id."""
    distinct = materialise(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    members = connected_components(links(distinct, max_bits), "a", "b")
    grouped = (distinct.join(members, distinct.bits == members.node, "left")
               .select("bits", "first_id", F.coalesce("component", "bits").alias("component")))
    grouped = materialise(grouped, "simhash-grouped")
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    smallest = materialise(smallest, "simhash-components")
    return materialise(grouped.join(smallest, "component").select("bits", "component", "component_id"), "simhash-named")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document that comes first in each group of near duplicates, with all its columns.

    The first one has the smallest id; rows without an id come last. Of rows
    equal in id and text one is kept.
    """
    content = F.xxhash64("text")
    prints = materialise(docs.select("doc_id", content.alias("content"), fingerprint_column(
        F.col("text"), shingle_words).alias("bits")), "simhash-fingerprints")
    first = (prints.join(_groups(prints, max_bits), "bits").groupBy("component")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "content")).alias("first")))
    first = materialise(first.select(F.col("first.doc_id").alias("_first_id"), F.col("first.content").alias("_content")),
                        "simhash-kept")
    same = F.col("doc_id").eqNullSafe(F.col("_first_id")) & (content == F.col("_content"))
    kept = docs.join(by_merge(first), same)
    return kept.dropDuplicates(["_first_id", "_content"]).drop("_first_id", "_content")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return group_near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
