"""Odd values that curation, parsing, metrics and storage have to get right."""

import math

import pytest
from pyspark.sql import functions as F

from assaylake.functions import structures as S
from assaylake.functions import values as V
from assaylake.operators import fingerprints as FP
from assaylake.operators import similarity as SIM
from assaylake.operators import training as TR
from assaylake.sinks import tables as sinks


def test_next_line_characters_count_as_white_space(spark):
    df = spark.createDataFrame([("5\u0085",), ("\u0085 7.5",), ("5\n",)], "v string")
    assert [r[0] for r in df.select(V.parsed_value(F.col("v"))).collect()] == [5.0, 7.5, 5.0]


def test_structures_with_a_trailing_line_feed_are_invalid(spark):
    df = spark.createDataFrame([("CC",), ("CC\n",)], "s string")
    assert [r[0] for r in df.select(S.valid_structure(F.col("s"))).collect()] == [True, False]


def test_activity_that_changed_target_is_found_under_its_current_one(spark):
    rows = [(1, "T1", "M1", "100", "2024-01-01"), (1, "T2", "M1", "100", "2024-02-01"),
            (2, "T2", "M2", "50", "2024-01-01"), (2, "T1", "M2", "50", "2024-03-01"), (3, "T2", "M3", "10", "2024-01-01")]
    activities = (spark.createDataFrame(rows, "activity_id long, target_id string, molecule_id string, standard_value string, day string")
                  .select("*", F.to_timestamp("day").alias("loaded_at"), F.to_timestamp("day").alias("recorded_at"),
                          F.lit("C").alias("canonical_smiles"), F.lit("IC50").alias("standard_type"),
                          F.lit("=").alias("standard_relation"), F.lit("nM").alias("standard_units"),
                          F.lit(1).cast("long").alias("assay_id")).drop("day"))
    assert {r["activity_id"] for r in TR.target_records(activities, "T1").collect()} == {2}
    assert {r["activity_id"] for r in TR.target_records(activities, "T2").collect()} == {1, 3}


@pytest.mark.parametrize("t", [0.01, 0.05, 0.3, 0.8, 1.0])
def test_bands_find_nearly_all_pairs_at_every_threshold(t):
    rows, bands = SIM.minhash_bands(t)
    assert 1 - (1 - t ** rows) ** bands >= 0.95


def test_snapshots_add_versions_and_hide_interrupted_ones(spark, tmp_path):
    root = str(tmp_path / "snapshots")
    nodes = spark.createDataFrame([("a", 1.0)], "node_id string, pic50 double")
    edges = spark.createDataFrame([("a", "b", 0.5)], "src string, dst string, similarity double")
    with pytest.raises(FileNotFoundError):
        sinks.load_snapshot(spark, root, "m", "performance")
    assert sinks.write_snapshot(spark, root, "m", "performance", nodes, edges) == 1
    # A write that stopped after its nodes: not visible, and its number is not used again.
    tag = [F.lit("m").alias("model_name"), F.lit("performance").alias("strategy"), F.lit(2).alias("version")]
    nodes.select("*", *tag).write.mode("append").partitionBy(*sinks.SNAPSHOT_KEYS).parquet(f"{root}/nodes")
    assert sinks.load_snapshot(spark, root, "m", "performance", "nodes").first()["version"] == 1
    assert sinks.write_snapshot(spark, root, "m", "performance", nodes, edges) == 3
    assert sinks.load_snapshot(spark, root, "m", "performance", "nodes").count() == 1
    assert sinks.load_snapshot(spark, root, "m", "performance", "edges", 1).count() == 1


def _training_rows(spark):
    label = F.when(F.col("id") == 7, float("nan")).when(F.col("id") == 8, float("inf")).otherwise(
        F.col("id") % 2 * 2 + F.col("id") % 3)
    return spark.range(60).select(
        F.col("id").alias("activity_id"), label.cast("double").alias("label"),
        F.array(*[(F.col("id") % n == 0).cast("int") for n in (2, 3, 5)]).alias("features"))


def test_bit_variance_reads_the_training_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # Made-up fingerprints, one of them without any bit.
    rows = spark.createDataFrame([([0, 2],), ([2],), ([],), (None,)], "on_bits array<int>").mapInArrow(counted, "on_bits array<int>")
    variances = {r["bit"]: r["variance"] for r in FP.feature_variance(rows, "MACCS").collect()}
    assert seen.value == 4
    assert len(variances) == 166 and (variances[0], variances[1], variances[2]) == (0.1875, 0.0, 0.25)
    with pytest.raises(ValueError, match="empty"):
        FP.feature_variance(rows.limit(0), "MACCS")
