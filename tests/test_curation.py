"""Value parsing, classes, cap and pIC50 on small rows built here, with odd values."""

import datetime
import math
import unicodedata

from pyspark.sql import functions as F

from assaylake.functions import values as V
from assaylake.operators import curation as C
from assaylake.sources.tables import SCHEMAS

T0 = datetime.datetime(2024, 1, 1)


def _acts(spark, rows):
    # Made-up activity deliveries: (activity_id, standard_type, standard_value, loaded_at offset days)
    full = [(aid, "TGT000000001", f"CPD{aid:010d}", "CC", st, "=", sv, "nM", 1, T0,
             T0 + datetime.timedelta(days=d)) for aid, st, sv, d in rows]
    return spark.createDataFrame(full, SCHEMAS["activities"])


def test_parse_standard_value_statuses(spark):
    raw = [(1, "IC50", " 35.5 ", 0), (2, "IC50", "1,250", 0), (3, "IC50", ">10000", 0),
           (4, "IC50", "NA", 0), (5, "IC50", "", 0), (6, "IC50", None, 0), (7, "IC50", "1.2e4", 0),
           (8, "IC50", "١٢", 0), (9, "IC50", "-5", 0), (10, "IC50", "0", 0),
           (11, "IC50", ".5", 0), (12, "IC50", " 7 ", 0)]
    got = {r["activity_id"]: (r["value"], r["status"])
           for r in C.parse_standard_value(C.current_activities(_acts(spark, raw))).collect()}
    assert got[1] == (35.5, "ok")
    assert got[2] == (None, "unparseable")
    assert got[3] == (None, "unparseable")
    assert got[4] == (None, "unparseable")
    assert got[5] == (None, "unparseable")
    assert got[6] == (None, "null")
    assert got[7] == (12000.0, "ok")
    assert got[8] == (None, "unparseable")
    assert got[9] == (-5.0, "ok")
    assert got[10] == (0.0, "ok")
    assert got[11] == (0.5, "ok")
    assert got[12] == (7.0, "ok")


def test_curate_potency_edges(spark):
    raw = [(1, "IC50", "1000", 0), (2, "IC50", "10000", 0), (3, "IC50", "5000", 0),
           (4, "ic50", "0", 0), (5, "IC50 ", "-3", 0), (6, "Ki", "10", 0),
           (7, "IC50", "1e9", 0), (8, "IC50", "n.d.", 0)]
    got = {r["activity_id"]: (r["bioactivity_class"], r["pic50"])
           for r in C.curate_potency(_acts(spark, raw)).collect()}
    assert set(got) == {1, 2, 4, 5, 7}
    assert got[1][0] == "active" and math.isclose(got[1][1], 6.0)
    assert got[2][0] == "inactive" and math.isclose(got[2][1], 5.0)
    assert got[4] == ("active", float("inf"))
    assert got[5][0] == "active" and math.isnan(got[5][1])
    assert got[7][0] == "inactive" and math.isclose(got[7][1], 1.0)  # capped at 1e8 nM


def test_current_activities_latest_wins_and_is_idempotent(spark):
    raw = [(1, "IC50", "5", 0), (1, "IC50", "7", 3), (1, "IC50", "7", 3), (2, "IC50", "9", 1),
           (2, "IC50", "8", 0)]
    acts = _acts(spark, raw)
    once = C.current_activities(acts)
    twice = C.current_activities(once)
    got = {r["activity_id"]: r["standard_value"] for r in once.collect()}
    assert got == {1: "7", 2: "9"}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_curation_is_one_shuffle(spark):
    acts = _acts(spark, [(1, "IC50", "5", 0)])
    plan = C.curate_potency(acts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1


def test_correction_to_intermediate_removes_row(spark):
    raw = [(1, "IC50", "5", 0), (1, "IC50", "5000", 2)]
    assert C.curate_potency(_acts(spark, raw)).count() == 0


def test_missing_column_is_reported(spark):
    acts = _acts(spark, [(1, "IC50", "5", 0)]).drop("standard_value")
    try:
        C.curate_potency(acts)
    except ValueError as exc:
        assert "standard_value" in str(exc)
    else:
        raise AssertionError("absent column not reported")
    assert F is not None


def test_each_value_is_parsed_once(spark):
    rows = spark.createDataFrame([], "activity_id long, target_id string, molecule_id string, canonical_smiles string, "
                                     "standard_type string, standard_value string, loaded_at timestamp")
    plan = C.curate_potency(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1


def test_all_blanks_are_trimmed_at_both_ends(spark):
    blanks = [chr(c) for c in range(0x3001) if unicodedata.category(chr(c)).startswith("Z")] + list("\t\n\x0b\f\r\x85")
    rows = spark.createDataFrame([(f"{b}7 {b}5{b}{b}",) for b in blanks] + [("\u200b7 5",)], "text string")
    trimmed = [r[0] for r in rows.select(V.unicode_trim(F.col("text"))).collect()]
    assert trimmed == [f"7 {b}5" for b in blanks] + ["\u200b7 5"]


def test_moved_activities_bring_only_their_id_and_time(spark):
    # Made-up deliveries: activity 1 stays, 2 moves away from target A, 3 moves to it, 4 never was there.
    made = spark.createDataFrame(
        [(1, "A", "5", 1), (2, "A", "6", 1), (2, "B", "7", 2), (3, "B", "8", 1), (3, "A", "9", 2), (4, "B", "1", 1)],
        "activity_id long, target_id string, standard_value string, loaded_at int")
    found = C.deliveries_of_target(made, "A")
    assert {tuple(r) for r in found.collect()} == {
        (1, "A", "5", 1), (2, "A", "6", 1), (2, None, None, 2), (3, None, None, 1), (3, "A", "9", 2)}
    assert {r["activity_id"] for r in C.current_activities(found).where("target_id = 'A'").collect()} == {1, 3}
