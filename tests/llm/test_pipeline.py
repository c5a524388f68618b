"""The corpus pipeline from end to end on a few documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars long, size string, taken int, _lines string, component string"


@pytest.fixture
def folder(spark, tmp_path):
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(300)]

    def prose(n, extra=()):
        return "\n".join(" ".join(draw.choice(words) for _ in range(8)) for _ in range(n)) + "".join(f"\n{x}" for x in extra)

    passage = [prose(1) for _ in range(3)]
    texts = {i: prose(12) for i in range(20)}
    texts[20] = texts[3].upper()  # its fingerprint is the same
    texts |= {i: prose(12, passage) for i in (21, 22)}
    texts |= {i: prose(6, ["zzhate zzscum " * 6]) for i in range(30, 50)}  # made-up toxic wording
    rows = [(i, t, "ab"[i % 2], len(t), f"s{i}", i, "kept", None) for i, t in texts.items()]
    rows += [(None, prose(12), "a", 0, "no id", 1, None, None), (60, None, None, None, "null", 2, None, None),
             (61, "", "b", 0, "empty", 3, None, None), rows[5]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"file://{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(30 <= i < 50)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"file://{tmp_path}/labels.parquet")
    return f"file://{tmp_path}"


def test_each_stage_keeps_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        left = [(r.doc_id, r.size) for r in docs.collect()]
        assert (None, "no id") in left or name == "source_mixing"
        assert not {i for i, _ in left if i and 30 <= i < 50}
        if name == "line_dedup":
            texts = {r.doc_id: r.text.count("\n") for r in docs.where("doc_id in (21, 22)").collect()}
            assert texts == {21: 14, 22: 11}
        if name == "near_duplicates":
            assert {i for i, _ in left} == {None, *range(20), 21, 22, 60} and len(left) == 24
            assert all(r.size == f"s{r.doc_id}" for r in docs.where("_lines = 'kept'").collect())
    tokens = corpus_pipeline.encode(spark, docs, folder)
    both = tokens.groupBy("doc_id").agg(F.max("decoded").alias("decoded")).join(
        docs.groupBy("doc_id").agg(F.max(F.coalesce("text", F.lit(""))).alias("text")), "doc_id")
    assert both.count() > 15 and both.where("length(decoded) < length(text) / 2").isEmpty()
