"""From raw documents to training tokens.

Each stage takes what the one before has kept: toxic documents go, later
copies of repeated passages go, one document of each group of near duplicates
stays, the sources are mixed to their target weights, and the mix is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm import bpe, lines, mixing, simhash, toxicity
from assaylake.llm.tables import materialise, read_table


#: Columns that the stages look at or change; all others are carried along.
USED = ("doc_id", "text", "source", "n_chars")


def carrying(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage with all columns it does not use set aside, so that their names can't clash with its own."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    packed = docs.select(*[c for c in docs.columns if c in USED], F.struct(F.lit(0).alias("_"), *rest).alias("_carried"))
    return stage(packed).select(*[c if c in USED else F.col(f"_carried.`{c}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones does not take for toxic."""
    labelled = read_table(spark, folder, "documents")
    model = toxicity.fit_on_labels(labelled, read_table(spark, folder, "labels"))
    return carrying(docs, lambda rows: toxicity.drop_toxic(rows, model))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of passages of three or more lines."""
    return carrying(docs, lines.drop_repeated_passages)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return carrying(docs, simhash.keep_one_per_group)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return carrying(docs, lambda rows: mixing.mixed_rows(mixing.mix_sources(rows, mixing.cycle_weights)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text they stand for."""
    return bpe.tokenise(docs, bpe.default_tokenizer()).select("doc_id", "source", "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder, each written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
