"""Exact ranks and quantiles."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from assaylake.operators import nodes as N
from assaylake.operators import ranking
from assaylake.sources.tables import read_table

from conftest import data_root


def _cuts(df):
    return {r["model_name"]: (r["n"], r["q1"], r["q2"], r["q3"]) for r in df.collect()}


def test_quartiles_of_groups_match_numpy(spark):
    scored = read_table(spark, os.path.join(data_root(), "sf0.01"), "scored_compounds")
    nodes = N.upsert_nodes(scored).cache()
    cuts = _cuts(N.quartile_cuts(nodes, ["model_name"]))
    values = {}
    for row in nodes.where("pic50 is not null").collect():
        values.setdefault(row["model_name"], []).append(row["pic50"])
    assert set(cuts) == set(values)
    for name, (n, *got) in cuts.items():
        assert n == len(values[name])
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got, np.percentile(values[name], [25, 50, 75])))


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(0, 5000).selectExpr("id", "id % 7 AS g", "(id * 7919) % 1000 AS v")
    out = ranking.global_row_number(df, ["g"], "v", ["id"])
    rows = out.collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r["g"], []).append((r["v"], r["id"], r["row_number"], r["row_number_of"]))
    for g, items in by_group.items():
        items.sort()
        assert [x[2] for x in items] == list(range(1, len(items) + 1))
        assert all(x[3] == len(items) for x in items)


def test_text_keys_are_numbered_over_many_tasks(spark):
    ids = [f"TGT{i:09}" for i in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = ranking.numbered_in_order(spark.createDataFrame([(i,) for i in ids[::-1]], "id string"), ["id"])
        assert [r.id for r in numbered.orderBy("row_number").collect()] == ids
        assert sorted(r.row_number for r in numbered.collect()) == list(range(1, 401))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_quartiles_read_their_input_once(spark, tmp_path):
    path = str(tmp_path / "values")
    spark.range(100).selectExpr("id % 3 as g", "cast(id as double) as pic50").write.parquet(path)
    cuts = N.quartile_cuts(spark.read.parquet(path), ["g"])
    assert not [file for file in cuts.inputFiles() if path in file]
    assert {r["g"]: (r["n"], r["q1"], r["q2"], r["q3"]) for r in cuts.collect()} == {
        0: (34, 24.75, 49.5, 74.25), 1: (33, 25.0, 49.0, 73.0), 2: (33, 26.0, 50.0, 74.0)}


def test_buckets_count_the_cuts_below_a_value(spark):
    rows = spark.createDataFrame([(v, list(range(10, 10 + n))) for n in (1, 3, 6, 7) for v in range(8, 19)], "v int, _cuts array<int>")
    for row in rows.select("v", "_cuts", ranking._cuts_below(F.col("v"), 8).alias("below")).collect():
        assert row["below"] == sum(cut < row["v"] for cut in row["_cuts"])
