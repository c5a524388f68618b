"""Stream jobs: independent of the order and size of deliveries, and safe to restart."""

import datetime
import math
import os
import tempfile
from assaylake.sources.tables import SCHEMAS
from assaylake.streaming import jobs as SJ

T0 = datetime.datetime(2024, 1, 1)


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def _acts(spark, rows):
    # Made-up deliveries: (activity_id, standard_value, loaded_at offset in days)
    return spark.createDataFrame(
        [(a, "TGT000000001", "CPD0000000001", "CC", "IC50", "=", v, "nM", 1, T0,
          T0 + datetime.timedelta(days=d)) for a, v, d in rows], SCHEMAS["activities"])


def _deliver(dfs, folder):
    for i, df in enumerate(dfs):
        df.coalesce(1).write.parquet(f"{folder}/d{i:03d}")


def test_ingest_restarts_without_loss_or_doubles(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    src, table, ck = f"{work}/src", f"{work}/table", f"{work}/ck"
    first = [_acts(spark, [(1, "5", 0), (2, "6", 0)]), _acts(spark, [(1, "7", 1)])]
    later = [_acts(spark, [(3, "1", 2), (1, "3", 0)]), _acts(spark, [(2, "2", 5), (2, "2", 5)])]
    _deliver(first, src)
    SJ.ingest_activities(spark, f"{src}/*", table, ck, 1)
    for i, df in enumerate(later):
        df.coalesce(1).write.parquet(f"{src}/d{i + 10:03d}")
    out = SJ.ingest_activities(spark, f"{src}/*", table, ck, 1)
    got = {r["activity_id"]: r["standard_value"] for r in out.collect()}
    assert got == {1: "7", 2: "2", 3: "1"}
    assert out.count() == 3


def test_stream_curated_removes_corrected_rows(spark):
    work = tempfile.mkdtemp(prefix="curated-")
    src = f"{work}/src"
    _deliver([_acts(spark, [(1, "5", 0), (2, "50000", 0)]),
              _acts(spark, [(1, "5000", 3), (2, "n.d.", 1), (3, "20", 0)])], src)
    out = SJ.stream_curated_potency(spark, f"{src}/*", f"{work}/t", f"{work}/ck", 1)
    assert sorted(r["activity_id"] for r in out.collect()) == [3]
