"""File readers and writers: exact round trips on small rows built here."""

import tempfile

import pytest
from pyspark.sql import types as T

from assaylake.sinks import tables as sinks
from assaylake.sources import files


def test_indexed_csv_round_trip(spark):
    d = tempfile.mkdtemp()
    df = spark.createDataFrame([(0, "CCO", 5.5), (1, "CCN", None)], "ord long, smiles string, pic50 double")
    df.coalesce(1).write.option("header", "true").csv(f"{d}/r")
    got = files.read_indexed_csv(spark, f"{d}/r", T.StructType([
        T.StructField("smiles", T.StringType()), T.StructField("pic50", T.DoubleType())]))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_headerless_tsv_round_trip(spark):
    d = tempfile.mkdtemp()
    df = spark.createDataFrame([("CCO", 5.5), ("c1ccccc1", 7.25)], "smiles string, score double")
    df.coalesce(1).write.option("sep", "\t").csv(f"{d}/t")
    got = files.read_headerless_tsv(spark, f"{d}/t", T.StructType([
        T.StructField("smiles", T.StringType()), T.StructField("score", T.DoubleType())]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.collect()))


def test_wide_matrix_to_on_bits(spark):
    wide = spark.createDataFrame([("m1", 1, 0, 1), ("m2", 0, 0, 0)],
                                 "Name string, PubchemFP0 int, PubchemFP1 int, PubchemFP2 int")
    got = {r["id"]: r["on_bits"] for r in files.wide_to_on_bits(wide, "Name", "PubchemFP").collect()}
    assert got == {"m1": [0, 2], "m2": []}


def test_result_set_selection(spark):
    res = spark.createDataFrame(
        [(1, "final", 0, 3, "CC", 5.0), (1, "local_optima", 1, 2, "CN", 4.0),
         (1, "local_optima", 0, 2, "CO", 4.5), (1, "optimized", 0, 4, "CF", 7.0)],
        "run_id long, kind string, lane int, iteration int, smiles string, score double")
    got = [tuple(r) for r in files.load_result_set(res, "optima").orderBy("ord").collect()]
    assert got == [("CO", 4.5, 0), ("CN", 4.0, 1)]
    with pytest.raises(ValueError):
        files.load_result_set(res, "final")
    with pytest.raises(ValueError):
        files.load_result_set(res.where("kind = 'final'"), "optimized")


def test_metric_report_appends(spark):
    d = tempfile.mkdtemp()
    rep = spark.createDataFrame([("holdout", -1, "r2", 0.5)], "stage string, fold int, metric string, value double")
    sinks.write_metrics(rep, f"{d}/m", "m1")
    sinks.write_metrics(rep, f"{d}/m", "m2")
    back = spark.read.parquet(f"{d}/m")
    assert sorted(r["model_name"] for r in back.collect()) == ["m1", "m2"]


def test_records_keep_line_breaks(spark):
    d = tempfile.mkdtemp()
    rows = [(1, "two\nlines"), (2, "carriage\r\nreturn"), (3, ' "quoted", with a comma '), (4, ""), (5, None)]
    df = spark.createDataFrame(rows, "activity_id long, standard_value string")
    df.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{d}/r")
    assert sorted(map(tuple, files.read_records(spark, f"{d}/r", df.schema).collect())) == rows
