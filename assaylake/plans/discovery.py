"""From a search term to a network of leads in one restartable job."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from assaylake.functions import structures as S
from assaylake.operators import models as M
from assaylake.operators import molfiles as MF
from assaylake.operators import targets as TG
from assaylake.operators.structure_scorer import load_scorer, predicted
from assaylake.plans import jobs, modelling
from assaylake.sinks import tables as sinks
from assaylake.sources.tables import Tables

#: Size of the learners of the stacked model. Their rows are one target's records.
LEARNERS = {"forest_params": {"numTrees": 40, "maxDepth": 10}, "boosted_params": {"maxIter": 20, "maxDepth": 4}}
LANES = 20
ITERATIONS = 100


class Steps:
    """Steps of a job below one folder; a job started again goes on after the last finished one.

    A step writes to a folder of its own, which counts only once it is noted as
    finished, so what a stopped step leaves behind is never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def run(self, name: str, build: Callable[[str], object]) -> str:
        """Folder of a finished step; ``build`` writes it where it isn't there yet."""
        notes = f"{self.folder}/finished/{name}"
        try:
            return self.spark.read.schema("path string").parquet(notes).first()["path"]
        except (AnalysisException, TypeError):  # no note, or a note that was never completed
            path = f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"
        build(path)
        self.spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(notes)
        return path

    def table(self, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """A step that writes one table."""
        return self.spark.read.parquet(self.run(name, lambda path: sinks.write_table(rows(), path)))


def discover_leads(spark: SparkSession, tables: Tables, term: str, folder: str, lanes: int = LANES,
                   iterations: int = ITERATIONS, learners: dict | None = None) -> DataFrame:
    """Pick the target with most records for a term, model it, score all uploads, improve the best and link the leads.

    Returns one row of figures. ``folder`` keeps the ranked targets, curated
    records, training table, stored model, predictions, proposals, result sets and
    network; calling again with the same folder resumes. No matching target, no
    trainable record or no well-formed upload is an error.
    """
    steps = Steps(spark, folder)
    target = steps.table("targets", lambda: TG.scout_targets(tables.assay_targets, tables.activities, term)).orderBy("rank").first()
    target_id = target["target_id"]
    curated = steps.run("curation", lambda path: jobs.curate_target_records(spark, tables.activities, target_id, path))
    records = spark.read.parquet(f"{curated}/potency")
    trained = steps.run("training", lambda path: jobs.build_training_set(
        spark, records, tables.fingerprints, tables.molecules, path))
    rows = M.trainable(spark.read.parquet(f"{trained}/training").select("activity_id", F.col("pic50").alias("label")))

    def train(path: str) -> None:
        known = rows.join(records.select("activity_id", "canonical_smiles"), "activity_id")
        vectors, names = modelling.structure_vectors(known, "canonical_smiles", "label", "activity_id")
        M.save_model(spark, modelling.fit("stacked", vectors, learners or LEARNERS), "stacked", names, path)

    n_training = rows.count()
    if not n_training:
        raise ValueError(f"target {target_id!r} has no record to learn from")
    model = steps.run("model", train)
    scores = steps.table("predictions", lambda: MF.parse_molecule_lines(tables.molecule_lines).withColumn(
        "pic50", predicted(load_scorer(spark, model), F.col("smiles"))))
    start = scores.where(S.valid_structure(F.col("smiles")) & F.col("pic50").isNotNull()).orderBy(F.desc("pic50"), "smiles").first()
    if start is None:
        raise ValueError("no uploaded structure is well-formed")
    run = spark.createDataFrame([(1, target_id, start["smiles"], start["pic50"], lanes, iterations)],
                                "run_id long, model_name string, start_smiles string, start_score double, lanes int, iterations int")
    searched = steps.run("search", lambda path: modelling.optimise_leads(
        spark, run, tables.edit_fragments, {target_id: model}, path))
    leads = (spark.read.parquet(f"{searched}/results").where("kind = 'optimized'").groupBy("smiles")
             .agg(F.max("score").alias("pic50"), F.min(F.struct("iteration", "lane")).alias("at")))
    found = leads.agg(F.count("*").alias("n"), F.max("pic50").alias("best")).first()
    n_edges = 0
    if found["n"] > 1:
        # The order in which leads were found stands for the time of their score.
        nodes = leads.select(F.lit(target_id).alias("model_name"), "smiles", "pic50",
                             F.timestamp_seconds("at.iteration").alias("scored_at"),
                             (F.col("at.iteration").cast("long") * lanes + F.col("at.lane")).alias("score_id"))
        network = steps.run("network", lambda path: jobs.build_similarity_network(spark, nodes, target_id, path))
        n_edges = spark.read.parquet(f"{network}/edges").count()
    return spark.createDataFrame(
        [(target_id, records.count(), n_training, scores.count(), start["smiles"], start["pic50"], found["n"], found["best"], n_edges)],
        "target_id string, n_records long, n_training long, n_scored long, start_smiles string, start_pic50 double, "
        "n_leads long, best_pic50 double, n_edges long")
