"""Document fingerprints that follow edit distance.

A random walk reads a text character by character and holds every character
for a random number of steps that depends on the character and the step. All
texts share the same random choices, so two walks over equal text with a few
insertions or deletions soon fall into step again, and the number of steps at
which they read different characters follows the edit distance.

A fingerprint samples the walk at fixed random steps. Every sample position is
drawn from the whole length of the walk: as texts grow it moves on rarely, so
texts of similar length are sampled at mostly the same steps. The fingerprint
consists of several walks' samples, one hex digit each.

Near duplicates are found in two steps. Bands sample the digits of a
fingerprint; texts that agree in all digits of a band are candidates. A pair
of candidates is then verified on all digits, by two bits of each. An edit
sets a walk apart for a while and often leaves the other walks in step, so a
band samples a single walk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.cells import Near, links_in_cells
from assaylake.llm.components import connected_components
from assaylake.llm.tables import by_merge, materialise

WALKS = 4
SAMPLES = 32  # per walk
DIGITS = WALKS * SAMPLES
#: Random holding times repeat after so many steps, and characters fall into so many classes.
PERIOD = 1 << 12
CLASSES = 64
#: Characters walked through at once; bounds the memory of a task.
CHUNK_CHARS = 3_000_000
#: Digits of a band, all of one walk. Texts with one changed word meet in some band
#: with a probability of over 99%, those with 1% changed words with 96%.
BAND_DIGITS = 6
#: Candidates of a band that are compared in one go.
BLOCK = 2048
#: Share of equal digits from which texts count as near duplicates. Of 1,500 pairs of
#: unrelated texts none shared more than 0.29; with 1% changed words 95% share over 0.52.
LEAST_LIKENESS = 0.5


class Walker:
    """Shared random choices and the fingerprints that follow from them."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        self.classes = random.integers(0, CLASSES, 1 << 16, np.uint8)
        # Steps spent on a character of a class when the walk reaches it at a step: 1, 2, ... with halving odds.
        self.holds = np.minimum(random.geometric(0.5, WALKS * CLASSES * PERIOD), 40).astype(np.int32)
        self.schedules = [self._schedule(random) for _ in range(WALKS)]
        self.digits = random.integers(0, 16, (DIGITS, CLASSES), np.uint8)

    @staticmethod
    def _schedule(random: np.random.Generator) -> np.ndarray:
        """Sample steps of a walk: all (slot, step) pairs as sorted numbers slot * 2**40 + step.

        For a walk of n steps a slot uses its last step below n. That step is
        evenly spread over the n steps, and stays the same for n + 1 steps with
        probability n / (n + 1).
        """
        keys = []
        for slot in range(SAMPLES):
            step = 0
            while step < 1 << 40:
                keys.append((slot << 40) + step)
                step = int((step + 1) / (1.0 - random.random()))
        return np.array(keys, np.int64)

    def fingerprints(self, texts: list[str]) -> list[str]:
        """Fingerprints of texts, ``DIGITS`` hex digits each."""
        out: list[str] = ["0" * DIGITS] * len(texts)
        order = sorted((i for i, text in enumerate(texts) if text), key=lambda i: -len(texts[i]))
        chunk: list[int] = []
        size = 0
        for i in order:
            if chunk and size + len(texts[i]) > CHUNK_CHARS:
                self._walk(texts, chunk, out)
                chunk, size = [], 0
            chunk.append(i)
            size += len(texts[i])
        if chunk:
            self._walk(texts, chunk, out)
        return out

    def _walk(self, texts: list[str], chunk: list[int], out: list[str]) -> None:
        """Walk through a group of texts, longest first, all of them side by side."""
        lengths = np.array([len(texts[i]) for i in chunk], np.int64)
        # Characters lie by place and then by text: place i of text d is at offsets[i] + d.
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        offsets = np.concatenate(([0], np.cumsum(active)))
        kinds = np.empty(offsets[-1], np.uint8)
        for d, i in enumerate(chunk):
            codes = np.frombuffer(texts[i].encode("utf-32-le", "surrogatepass"), np.uint32)
            kinds[offsets[:len(codes)] + d] = self.classes[(codes ^ (codes >> 16)) & 0xFFFF]
        reached = np.empty((WALKS, len(kinds)), np.int32)
        steps = np.zeros((WALKS, len(chunk)), np.int32)
        tables = np.arange(WALKS, dtype=np.int32)[:, None] * (CLASSES * PERIOD)
        for n, start in zip(active.tolist(), offsets.tolist()):
            now, here = steps[:, :n], slice(start, start + n)
            reached[:, here] = now
            now += self.holds.take((now & (PERIOD - 1)) + (tables + kinds[here] * np.int32(PERIOD)))
        found = np.empty((len(chunk), DIGITS), np.uint8)
        column = np.arange(len(chunk))[:, None]
        slots = np.arange(SAMPLES, dtype=np.int64) << 40
        for walk, keys in enumerate(self.schedules):
            samples = keys[np.searchsorted(keys, slots + steps[walk][:, None]) - 1] - slots
            # The character read at a step is the last one reached by then: halve its range until it is found.
            low = np.zeros(samples.shape, np.int64)
            high = np.broadcast_to(lengths[:, None], samples.shape).copy()
            while (high - low > 1).any():
                middle = (low + high) >> 1
                by_then = reached[walk][offsets[middle] + column] <= samples
                low, high = np.where(by_then, middle, low), np.where(by_then, high, middle)
            salt = (samples * 2654435761 >> 12) & (CLASSES - 1)
            part = slice(walk * SAMPLES, (walk + 1) * SAMPLES)
            found[:, part] = self.digits[np.arange(DIGITS)[part], kinds[offsets[low] + column] ^ salt]
        table = np.frombuffer(b"0123456789abcdef", np.uint8)[found]
        for i, line in zip(chunk, table):
            out[i] = line.tobytes().decode()


_WALKER: Walker | None = None


def walker() -> Walker:
    """The worker's walker, made once."""
    global _WALKER
    if _WALKER is None:
        _WALKER = Walker()
    return _WALKER


def fingerprint_column(text: Column) -> Column:
    """Fingerprint of a text column; null counts as empty."""

    @F.pandas_udf("string")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(walker().fingerprints([t or "" for t in batch]), dtype=object)

    return fingerprints(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of equal digits of two fingerprints beyond what chance gives: 1 for equal ones, about 0 for strangers."""
    digits = F.sequence(F.lit(1), F.lit(DIGITS))
    same = F.aggregate(digits, F.lit(0), lambda n, i: n + (F.substr(left, i, F.lit(1)) == F.substr(right, i, F.lit(1))).cast("int"))
    return F.greatest(F.lit(0.0), (same / DIGITS - 1 / 16) * (16 / 15))


def _bands(fingerprint: Column) -> Column:
    """Array of bands: hashes of neighbouring digits of each walk."""
    starts = [1 + walk * SAMPLES + at for walk in range(WALKS) for at in range(0, SAMPLES - BAND_DIGITS + 1, BAND_DIGITS)]
    return F.array(*[F.xxhash64(F.lit(start), F.substring(fingerprint, start, BAND_DIGITS)) for start in starts])


def _two_bits(fingerprint: Column) -> list[Column]:
    """The two lowest bits of each digit, as numbers of 32 digits each."""
    low = F.translate(fingerprint, "0123456789abcdef", "0123" * 4)
    return [F.conv(F.substring(low, 1 + 32 * i, 32), 4, -10).cast("long").alias(f"bits_{i}") for i in range(DIGITS // 32)]


def near_groups(prints: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """Group of near duplicates of every document: columns ``doc_id`` and ``group_id``.

    Takes ``doc_id`` and ``fingerprint``. Two documents are linked if they
    agree in a band and in at least ``least`` of all digits, judged by two bits
    of each: of 15 ways to be unequal, 12 show in them. ``group_id`` is
    the smallest ``doc_id`` that links lead to, the document's own included.
    Equal fingerprints form a group however often they occur; texts without a
    character are such a group. Rows that repeat a ``doc_id`` count as one
    document if their fingerprints agree. An empty table has no groups.
    """
    most_unequal = round(DIGITS * (1 - least) * 12 / 15)

    def near(batch: pa.Table) -> Near:
        parts = [batch[f"bits_{i}"].to_numpy().view(np.uint64) for i in range(DIGITS // 32)]

        def within(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            apart = [part[left] ^ part[right] for part in parts]
            return sum(np.bitwise_count((x | x >> 1) & 0x5555555555555555) for x in apart) <= most_unequal

        return within

    firsts = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "edit-distinct")
    # Bits and bands are computed before each row is repeated for its bands.
    banded = firsts.select("first", *_two_bits(F.col("fingerprint")), _bands(F.col("fingerprint")).alias("bands"))
    cells = banded.select("*", F.explode("bands").alias("cell")).drop("bands")
    members = materialise(connected_components(links_in_cells(cells, "first", near, BLOCK), "a", "b"), "edit-members")
    named = (firsts.join(members, firsts["first"] == members["node"], "left")
             .select("fingerprint", F.coalesce("component", "first").alias("group_id")))
    return (prints.join(by_merge(named), "fingerprint").groupBy("doc_id").agg(F.min("group_id").alias("group_id")))


def compare_edits(edited: DataFrame) -> DataFrame:
    """How much of each document's fingerprint an edit and the following document share.

    Takes ``doc_id``, ``n_chars``, ``fingerprint``, ``edited_text`` and
    ``next_fingerprint``, and returns the fingerprint of the edited text with
    ``near_edited`` and ``near_next``, both from 0 to 1, and the document's
    group of near duplicates, ``group_id``.
    """
    prints = edited.withColumn("edited_fingerprint", fingerprint_column(F.col("edited_text")))
    compared = materialise(prints.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")), "edit-compared")
    return compared.join(by_merge(near_groups(compared.select("doc_id", "fingerprint"))), "doc_id", "left")
