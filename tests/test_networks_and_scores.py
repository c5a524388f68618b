"""Lane trajectories, optimiser networks, snapshot comparison, stored models and record files on rows made up here."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assaylake.operators import potency, scoring
from assaylake.plans import jobs
from assaylake.sinks import tables as sinks
from assaylake.sources import files

RUNS = "run_id long, model_name string, start_smiles string, start_score double, lanes int, iterations int"
PROPOSALS = "run_id long, lane int, iteration int, smiles string, score double, rules_passed int"


def test_networks_of_optimiser_results(spark):
    runs = spark.createDataFrame([(1, "m", "C", 5.0, 1, 9), (2, "m", "C", 5.0, 1, 9)], RUNS)
    results = spark.createDataFrame(
        [(1, "optimized", 0, 1, "CCCO", 6.0), (2, "optimized", 0, 1, "CCCO", 7.0), (1, "optimized", 0, 2, "CCCN", 6.5),
         (1, "optimized", 0, 3, "CCCC(", 6.5), (1, "optimized", 0, 4, "CC.CC", 9.0), (1, "local_optima", 0, 1, "CCCC", 5.0),
         (1, "final", 0, 4, "CCCF", 9.0)], "run_id long, kind string, lane int, iteration int, smiles string, score double")
    out = tempfile.mkdtemp()
    edges = [tuple(r) for r in jobs.optimiser_networks(spark, runs, results, out).collect()]
    assert edges == [("m", "optimized", "CCCO", "CCCN", pytest.approx(1 / 3), pytest.approx(1 / 3), pytest.approx(1 / 3))]
    nodes = {(r["node_id"], r["pic50"]) for r in spark.read.parquet(f"{out}/nodes").collect()}
    assert nodes == {("CCCO", 7.0), ("CCCN", 6.5), ("CCCC(", 6.5), ("CCCC", 5.0)}
    assert [r["network_type"] for r in spark.read.parquet(f"{out}/too_small").collect()] == ["optima"]


def test_snapshot_versions_are_compared(spark):
    root = tempfile.mkdtemp()
    for nodes, edges in ((["a", "b", "c"], [("a", "b"), ("b", "c")]), (["a", "b", "d"], [("b", "a"), ("d", "a")])):
        sinks.write_snapshot(spark, root, "m", "performance", spark.createDataFrame([(n,) for n in nodes], "node_id string"),
                             spark.createDataFrame(edges, "src string, dst string"))
    compare = lambda *versions: {tuple(r) for r in jobs.compare_snapshots(spark, root, "m", "performance", *versions).collect()}
    assert compare(1, 2) == {("node", "added", "d", ""), ("node", "removed", "c", ""), ("edge", "added", "a", "d"),
                             ("edge", "removed", "b", "c")}
    assert compare(1, 1) == set()
    with pytest.raises(ValueError, match="version 3"):
        compare(1, 3)


def test_stored_model_adds_the_leaves_that_apply(spark):
    models = spark.createDataFrame([("m", "PubChem", 1.0)], "model_name string, kind string, intercept double")
    members = spark.createDataFrame([("m", "forest", 0.5, 2.0)], "model_name string, member string, weight double, base_score double")
    leaves = spark.createDataFrame([("m", "forest", 0, 0, [1], [0], 4.0), ("m", "forest", 0, 1, [], [1], 8.0)],
                                   "model_name string, member string, tree int, leaf int, on_pos array<int>, off_pos array<int>, value double")
    features = spark.createDataFrame([("m", 0, "PubchemFP7"), ("m", 1, "PubchemFP3")], "model_name string, pos int, feature string")
    model = scoring.load_models(models, members, leaves.unionAll(leaves), features)
    lines = spark.createDataFrame([("f", i, s, "x") for i, s in enumerate(["A", "A", "B", "C", "D"])],
                                  "file_id string, line_no long, smiles string, molecule_id string")
    prints = spark.createDataFrame([("A", "PubChem", [3, 900]), ("A", "PubChem", [3, 900]), ("B", "PubChem", []),
                                    ("C", "PubChem", [3, 7]), ("D", "MACCS", [3])], "smiles string, kind string, on_bits array<int>")
    got = {r["line_no"]: r["pic50"] for r in scoring.score_lines(lines, prints, model).collect()}
    assert got == {0: 4.0, 1: 4.0, 2: 6.0, 3: 2.0, 4: None}
    with pytest.raises(ValueError, match="no features"):
        scoring.load_models(models, members, leaves, features.limit(0))


def test_contradicting_measurements_are_flagged(spark):
    rows = spark.createDataFrame([("t", "a", "active", 6.0), ("t", "a", "inactive", 4.5), ("t", "b", "active", 8.0),
                                  ("t", "b", "active", float("nan")), ("t", "c", "active", None)],
                                 "target_id string, molecule_id string, bioactivity_class string, pic50 double")
    consensus = potency.consensus_potency(rows)
    assert sorted(map(tuple, consensus.collect())) == [("t", "a", 2, 5.25, 1.5, True), ("t", "b", 1, 8.0, 0.0, False)]
    similar = spark.createDataFrame([("a", "b", 0.9), ("b", "c", 0.9)], "a string, b string, similarity double")
    assert [tuple(r) for r in potency.activity_cliffs(consensus, similar).collect()] == [("t", "a", "b", 0.9, 5.25, 8.0)]


def test_records_come_back_as_saved(spark):
    rows = [(1, ' 1,250 '), (2, ''), (3, None), (4, 'say "NA"'), (5, 'é\\')]
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("id", T.LongType())])
    path = f"{tempfile.mkdtemp()}/records"
    (spark.createDataFrame(rows, "id long, value string").select(F.col("id").alias(""), "*").write
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
    assert sorted(map(tuple, files.read_records(spark, path, schema).select("id", "value").collect())) == rows
    with pytest.raises(ValueError, match="missing"):
        files.read_records(spark, path, T.StructType([T.StructField("missing", T.StringType())]))
