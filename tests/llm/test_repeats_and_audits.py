"""Repeated passages, periodic runs and filter audits against plain versions.

All texts and labels here are made up for the tests.
"""

import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assaylake.llm import filter_audit, passages, periodic
from assaylake.llm.words import hashed_windows, hashed_words, window_places

ODD = [None, "", " \t\n", "one", "é ü", "a b c\x0bd\x0ce\rf", "w" * 70 + " " + "w" * 71, "w" * 71 + " " + "w" * 70]


def _sentences(draw, n):
    return " ".join(draw.choice(["red", "blue", "grün", "x" * 80, "one", "two"]) + str(draw.randrange(6)) for _ in range(n))


# --- word hashes ------------------------------------------------------------------------

def test_words_are_hashed_alike_in_any_text():
    texts = [*ODD, _sentences(random.Random(1), 500)]
    hashes, bounds = hashed_words(pa.array(["cut off", *texts, "too"])[1:-1])
    seen = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert bounds[i + 1] - bounds[i] == len(words)
        for word, found in zip(words, hashes[bounds[i]:bounds[i + 1]].tolist()):
            assert seen.setdefault(word, found) == found
    assert len(set(seen.values())) == len(seen)
    assert hashed_words(pa.array([], pa.string()))[1].tolist() == [0]


@pytest.mark.parametrize("length", [1, 2, 3, 13, 16])
def test_windows_are_equal_only_if_their_words_are(length):
    words = np.random.default_rng(2).integers(0, 2, 400).astype(np.uint64)
    found = hashed_windows(words, length).tolist()
    plain = [tuple(words[i:i + length].tolist()) for i in range(len(words) - length + 1)]
    assert len(found) == len(plain) and len(set(zip(found, plain))) == len(set(found)) == len(set(plain))


def test_windows_stay_within_their_text():
    text, first = window_places(np.array([0, 2, 2, 7]), 3)
    assert text.tolist() == [2, 2, 2] and first.tolist() == [2, 3, 4]


# --- repeated passages --------------------------------------------------------------------

def _without_copies(rows, length):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - length + 1 if doc_id is not None else 0):
            key = tuple(words[i:i + length])
            first[key] = min(first.get(key, doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = {i + k for i in range(len(words) - length + 1) for k in range(length)
                if doc_id is not None and first[tuple(words[i:i + length])] < doc_id}
        found.append((doc_id, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("counters", [1 << 16, 256])
def test_repeated_passages_equal_a_plain_version(spark, monkeypatch, counters):
    monkeypatch.setattr(passages, "GATHERED", 500)  # several sketches for each task
    draw = random.Random(3)
    shared = [_sentences(draw, n) for n in (4, 5, 6, 40)]
    rows = [(i, " ".join(draw.choice([_sentences(draw, draw.randrange(12)), draw.choice(shared)]) for _ in range(4)))
            for i in range(60)]
    rows += [(100 + i, shared[3]) for i in range(30)] + [(1000 + i, t) for i, t in enumerate(ODD)]
    rows += [(7, shared[3]), (7, shared[2]), rows[5], rows[5], (None, shared[3]), (-1, "one " * 30), (2000, "one " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    left = passages.drop_repeated_words(docs, length=5, most_counters=counters)
    assert sorted(map(tuple, left.select("doc_id", "text", "n_words", "n_removed").collect()), key=repr) == _without_copies(rows, 5)


def test_repeated_passages_keep_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, "x", 1), (2, "z a b c", 8, "y", 2)],
                                 "doc_id int, text string, n_removed int, `row` string, `span.s` int")
    left = passages.drop_repeated_words(docs, length=3)
    assert left.columns == ["doc_id", "text", "row", "span.s", "n_words", "n_removed"]
    assert sorted(map(tuple, left.collect())) == [(1, "a b c", "x", 1, 3, 0), (2, "z", "y", 2, 4, 3)]
    assert passages.drop_repeated_words(docs.limit(0)).count() == 0


# --- periodic runs --------------------------------------------------------------------------

def _runs(words, least_words, least_periods):
    found = set()
    for period in range(1, len(words) // least_periods + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if at > start and length >= max(least_words, least_periods * period) and not smaller:
                found.add((start, length, period))
            at += at == start
    return sorted(found)


@pytest.mark.parametrize("least", [(24, 3), (6, 2), (5, 3)])
def test_runs_equal_a_plain_search(least):
    draw = random.Random(4)
    for _ in range(400):
        letters = draw.randint(1, 3)
        words = [draw.randrange(letters) for _ in range(draw.randint(1, 12))] * 80
        words = words[:draw.randint(1, 80)]
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = draw.randrange(letters)
        assert periodic.runs(np.array(words, np.uint64), *least) == _runs(words, *least), words


def test_runs_are_collapsed(spark):
    phrase = "say it once more and then "
    texts = [*ODD, "first " + phrase * 5 + "last", "la " * 23, "la " * 24, "la " * 5000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic.find_periodic_runs(docs.unionAll(docs)).collect()}
    n = len(ODD)
    assert [found[i].runs for i in range(n)] == [[]] * n and found[0].collapsed == "" and found[4].collapsed == "é ü"
    assert list(map(tuple, found[n].runs)) == [(1, 30, 6)] and found[n].collapsed == "first " + phrase + "last"
    assert found[n + 1].runs == [] and found[n + 2].collapsed == found[n + 3].collapsed == "la"
    report = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    assert tuple(report[n])[1:6] == (1, 1, 30, 6, 5000) and tuple(report[0])[1:6] == (0, None, None, None, None)
    assert periodic.find_periodic_runs(docs.limit(0)).count() == 0


# --- filter audit -----------------------------------------------------------------------------

def test_sorted_lists_are_merged():
    draw = np.random.default_rng(5)
    for few, many in ((0, 5), (3, 50), (50, 3), (20, 20), (4, 0)):
        a, b = (np.unique(draw.integers(0, 60, n)) for n in (few, many))
        assert filter_audit.union(a, b).tolist() == sorted({*a.tolist()} | {*b.tolist()})
        assert filter_audit.absent(a, b).tolist() == sorted({*a.tolist()} - {*b.tolist()})


def test_audit_equals_running_the_filters_in_every_order(spark):
    draw = random.Random(6)
    rows = [(draw.randrange(150), draw.choice(["a", "b", "", None]), *(draw.choice([True, False, None]) for _ in range(4)))
            for _ in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, part string, x boolean, y boolean, z boolean, filters boolean").repartition(7)
    filters = {"X": F.col("x"), "Y": F.col("y"), "Z": F.col("z")}
    found = filter_audit.audit_filters(docs, "part", filters, {"good": F.col("filters")})
    want, shapley = [], defaultdict(int)
    for part in {r[1] or "" for r in rows}:
        every = [({c for c, fails in zip("XYZ", r[2:5]) if fails}, r[5]) for r in rows if (r[1] or "") == part]
        for order in permutations("XYZ"):
            left = every
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                shapley[part, name] += len(removed)
                want.append((part, "".join(order), step, len(left), len(removed),
                             sum(name in r[0] for r in every) - len(removed), sum(r[0] == {name} for r in every),
                             sum(bool(r[1]) for r in removed), name))
    want = sorted((*w[:-1], shapley[w[0], w[-1]]) for w in want)
    assert sorted(map(tuple, found.collect())) == want
    assert filter_audit.audit_filters(docs.limit(0), "part", filters, {}).count() == 0


def test_text_checks_tell_copies_of_smaller_ids(spark):
    rows = [(3, "A b b $"), (1, "A b b $"), (1, "A b b $"), (None, "A b b $"), (5, None), (4, ""), (6, "É x")]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, source string, n int")
    found = sorted((r.doc_id or 0, *r.n, r.chars, r.special, r.copy) for r in filter_audit.with_text_checks(docs).collect())
    assert found == [(0, 4, 3, 1, 7, True, False), (1, 4, 3, 1, 7, True, False), (1, 4, 3, 1, 7, True, False),
                     (3, 4, 3, 1, 7, True, True), (4, 0, 0, 0, 0, False, False), (5, 0, 0, 0, 0, False, True),
                     (6, 2, 2, 0, 3, False, False)]
