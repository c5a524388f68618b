"""Hashes of words and of runs of consecutive words, computed for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
#: What to keep of eight bytes of which the first 0, 1, ... 8 belong to a word.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longer words are hashed one by one.
_SHORT = 64
#: Bytes of text that are worked on at once; the hashes and places of their words take many times as much memory.
PIECE_BYTES = 1 << 21


def pieces(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts in slices of about ``PIECE_BYTES``, each with the place of its first text.

    Texts are never cut; one that is longer makes a slice longer.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(ends // PIECE_BYTES)) + 1).tolist(), len(texts)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield start, texts[start:end]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where the words of each text begin.

    The second array has one entry more than there are texts: the words of text
    i are those from entry i to entry i + 1. Words are separated by ASCII white
    space; a null text has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    size = offsets[-1] - offsets[0]
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.zeros(size + 8, np.uint8)
    data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space = _SPACE[data[:size]]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    begins, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    return _hashes(data, begins, ends), np.searchsorted(begins, offsets)


def _hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from each place on
    lengths = ends - begins
    hashes = lengths.astype(np.uint64)
    for at in range(0, _SHORT, 8):
        longer = np.flatnonzero(lengths > at)
        if not len(longer):
            break
        part = eight[begins[longer] + at] & _KEEP[np.minimum(lengths[longer] - at, 8)]
        hashes[longer] = followed(hashes[longer], part)
    for i in np.flatnonzero(lengths > _SHORT):
        hashes[i] = xxhash.xxh64_intdigest(data[begins[i]:ends[i]])
    return mixed(hashes)


def followed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring stretches from the hash of each; their order counts."""
    both = (first ^ first >> _HALF) * _FACTOR + second
    return (both ^ both >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The same hashes with every bit depending on all others."""
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> _HALF


def hashed_windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words, by the place of the first.

    Stretches of 1, 2, 4, ... words are put together to the length asked for.
    """
    found, covered, size, stretch = None, 0, 1, words
    while True:
        if length & size:
            if found is None:
                found = stretch
            else:
                places = max(0, len(stretch) - covered)
                found = followed(found[:places], stretch[covered:])
            covered += size
        if covered == length:
            return mixed(found)
        stretch = followed(stretch[:max(0, len(stretch) - size)], stretch[size:])
        size *= 2


def window_places(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word (counted over all texts) of every window that lies in one text."""
    n = np.maximum(np.diff(bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    return text, np.arange(len(text)) - (np.cumsum(n) - n)[text] + bounds[:-1][text]
