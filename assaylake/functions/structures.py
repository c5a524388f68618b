"""Column expressions over structure strings (SMILES text).

These are string-level stand-ins for chemistry: shingle sets for similarity,
hashed buckets for fixed-width models, a syntactic validity check, salt
stripping and descriptor rules. All are built-in Spark expressions, so they
run inside whole-stage code generation without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WIDTH = 3
# Characters a structure string may contain.
STRUCTURE_CHARACTERS = r"^[A-Za-z0-9@+\-\[\]()=#$/\\%.:*]+\z"
# Drug-likeness bounds (inclusive): molecular weight, logP, H donors, H acceptors.
DRUGLIKE_BOUNDS = {"mw": 500.0, "logp": 5.0, "num_h_donors": 5.0, "num_h_acceptors": 10.0}


def shingles(text: Column, width: int = SHINGLE_WIDTH) -> Column:
    """Sorted distinct substrings of exactly ``width`` code points."""
    n = F.length(text)
    grams = F.transform(F.sequence(F.lit(1), n - width + 1),
                        lambda i: F.substring(text, i, width))
    return F.when(n >= width, F.array_sort(F.array_distinct(grams))).otherwise(
        F.array().cast("array<string>"))


def shingle_counts(text: Column, width: int = SHINGLE_WIDTH) -> Column:
    """Map shingle -> number of occurrences (repeats counted)."""
    n = F.length(text)
    grams = F.transform(F.sequence(F.lit(1), n - width + 1),
                        lambda i: F.substring(text, i, width))
    distinct = F.array_distinct(grams)
    counts = F.transform(distinct, lambda g: F.struct(
        g.alias("k"), F.size(F.filter(grams, lambda x: x == g)).alias("v")))
    return F.when(n >= width, F.map_from_entries(counts)).otherwise(
        F.create_map().cast("map<string,int>"))


def hashed_buckets(shingle_set: Column, width: int = 2048) -> Column:
    """Sorted distinct buckets in [0, width) of a shingle set, by a fixed text hash."""
    return F.array_sort(F.array_distinct(F.transform(
        shingle_set, lambda s: F.pmod(F.xxhash64(s), F.lit(width)).cast("int"))))


def tanimoto(a: Column, b: Column) -> Column:
    """|A and B| / |A or B| of two distinct-element arrays; null when both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, F.size(F.array_intersect(a, b)) / union)


def bag_overlap(m1: Column, m2: Column) -> Column:
    """Sum over shared keys of the smaller count of two count maps."""
    return F.aggregate(F.map_keys(m1), F.lit(0).cast("long"),
                       lambda acc, k: acc + F.least(m1[k], F.coalesce(m2[k], F.lit(0))))


def map_total(m: Column) -> Column:
    return F.aggregate(F.map_values(m), F.lit(0).cast("long"), lambda acc, v: acc + v)


def largest_fragment(text: Column, min_length: int = 3) -> Column:
    """Longest '.'-separated piece, the first on ties; null when shorter than min_length."""
    best = F.aggregate(F.split(text, r"\."), F.lit(""),
                       lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc))
    return F.when(F.length(best) >= min_length, best)


def is_single_fragment(text: Column) -> Column:
    return ~text.contains(".")


def _balanced_parentheses(text: Column) -> Column:
    parens = F.regexp_replace(text, r"[^()]", "")
    steps = F.transform(F.sequence(F.lit(1), F.greatest(F.length(parens), F.lit(1))),
                        lambda i: F.when(F.substring(parens, i, 1) == "(", 1)
                        .when(F.substring(parens, i, 1) == ")", -1).otherwise(0))
    state = F.aggregate(steps, F.struct(F.lit(0).alias("d"), F.lit(True).alias("ok")),
                        lambda acc, s: F.struct((acc["d"] + s).alias("d"),
                                                (acc["ok"] & (acc["d"] + s >= 0)).alias("ok")))
    return state["ok"] & (state["d"] == 0)


def _all_even(labels: Column) -> Column:
    return F.forall(F.array_distinct(labels),
                    lambda x: F.size(F.filter(labels, lambda y: y == x)) % 2 == 0)


def valid_structure(text: Column) -> Column:
    """Syntactic check of a structure string (necessary, not sufficient).

    Non-empty; allowed characters only; parentheses balance and never close
    first; square brackets balance, never nest and never close first; outside
    brackets each ring digit, and each %nn label, occurs an even number of times.
    """
    brackets = F.regexp_replace(text, r"[^\[\]]", "")
    outside = F.regexp_replace(text, r"\[[^\]]*\]", "")
    pct_labels = F.regexp_extract_all(outside, F.lit(r"%([0-9]{2})"), 1)
    digits = F.regexp_extract_all(F.regexp_replace(outside, r"%[0-9]{2}", ""), F.lit(r"([0-9])"), 1)
    return (F.coalesce(
        (F.length(text) > 0)
        & text.rlike(STRUCTURE_CHARACTERS)
        & brackets.rlike(r"^(\[\])*$")
        & _balanced_parentheses(text)
        & _all_even(pct_labels)
        & _all_even(digits), F.lit(False)))


def druglike_rules_passed(mw: Column, logp: Column, donors: Column, acceptors: Column) -> Column:
    """How many of the four inclusive bounds hold; a null descriptor fails its rule."""
    checks = [(mw, DRUGLIKE_BOUNDS["mw"]), (logp, DRUGLIKE_BOUNDS["logp"]),
              (donors, DRUGLIKE_BOUNDS["num_h_donors"]), (acceptors, DRUGLIKE_BOUNDS["num_h_acceptors"])]
    total = F.lit(0)
    for col, bound in checks:
        total = total + F.coalesce((col <= F.lit(bound)).cast("int"), F.lit(0))
    return total.cast("int")


# Reference SQL (DuckDB) for the structure-level queries.
DRUGLIKE_RULES_SQL = """
SELECT molecule_id,
       (coalesce((mw <= 500)::INTEGER, 0) + coalesce((logp <= 5)::INTEGER, 0)
        + coalesce((num_h_donors <= 5)::INTEGER, 0) + coalesce((num_h_acceptors <= 10)::INTEGER, 0))::INTEGER
       AS rules_passed
FROM molecules
"""

SINGLE_FRAGMENT_MOLECULES_SQL = """
SELECT molecule_id, canonical_smiles FROM molecules WHERE NOT contains(canonical_smiles, '.')
"""

LARGEST_FRAGMENT_SQL = """
SELECT molecule_id,
       CASE WHEN length(f) >= 3 THEN f END AS fragment
FROM (SELECT molecule_id,
             list_reduce(string_split(canonical_smiles, '.'),
                         lambda acc, x: CASE WHEN length(x) > length(acc) THEN x ELSE acc END) AS f
      FROM molecules)
"""
