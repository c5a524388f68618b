"""Set-similarity joins against a brute-force pass over all pairs in Python."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from assaylake.operators import similarity as SIM
from assaylake.sources.tables import read_table

from conftest import data_root


def _brute(items, t):
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(items.items()), 2):
        sim = len(sa & sb) / len(sa | sb)
        if sim >= t - 1e-12:
            out[(a, b)] = sim
    return out


@pytest.mark.parametrize("t", [0.5, 0.8, 1.0])
def test_exact_join_equals_brute_force(spark, t):
    mols = read_table(spark, os.path.join(data_root(), "sf0.001"), "molecules")
    items = {r["smiles"]: set(r["sh"]) for r in SIM.structure_items(mols).collect()}
    got = {(r["a"], r["b"]): r["similarity"] for r in SIM.similarity_join(mols, t).collect()}
    want = _brute(items, t)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)


def test_approx_join_has_no_wrong_pairs_and_high_recall(spark):
    mols = read_table(spark, os.path.join(data_root(), "sf0.01"), "molecules")
    exact = {(r["a"], r["b"]): r["similarity"] for r in SIM.similarity_join(mols, 0.8).collect()}
    approx = {(r["a"], r["b"]): r["similarity"] for r in SIM.similarity_join_approx(mols, 0.8).collect()}
    assert set(approx) <= set(exact)
    assert all(approx[k] == exact[k] for k in approx)
    assert len(approx) >= 0.95 * len(exact)


def test_fingerprint_join_on_built_sets(spark):
    # Made-up fingerprints: ids with small on-bit sets, one empty (failed run).
    rows = [("m1", "PubChem", [1, 2, 3, 4]), ("m2", "PubChem", [1, 2, 3, 5]),
            ("m3", "PubChem", [1, 2, 3, 4]), ("m4", "PubChem", []), ("m5", "MACCS", [1, 2, 3, 4])]
    fps = spark.createDataFrame(rows, "molecule_id string, kind string, on_bits array<int>")
    got = {(r["a"], r["b"]): r["similarity"]
           for r in SIM.fingerprint_similarity_join(fps, "PubChem", 0.6).collect()}
    assert got == {("m1", "m2"): 0.6, ("m1", "m3"): 1.0, ("m2", "m3"): 0.6}
    assert F is not None


def test_threshold_out_of_range(spark):
    mols = read_table(spark, os.path.join(data_root(), "sf0.001"), "molecules")
    with pytest.raises(ValueError):
        SIM.similarity_join(mols, 0.0)
