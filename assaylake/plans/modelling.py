"""Model building, scoring and the closed optimisation loop.

Training vectors come from one target's curated records and the latest
fingerprints (``fingerprint`` models) or from hashed shingles of the
structure string (``structure`` models, which can score any new structure
line). Stored models carry their ordered feature list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions import structures as S
from assaylake.operators import edits as ED
from assaylake.operators import fingerprints as FP
from assaylake.operators import models as M
from assaylake.operators import replay as R
from assaylake.operators import training as TR
from assaylake.operators.lane_search import search_lanes
from assaylake.operators.structure_scorer import STRUCTURE_KIND, load_scorer
from assaylake.plans import jobs
from assaylake.sinks import tables as sinks


def fingerprint_vectors(records: DataFrame, fingerprints: DataFrame, molecules: DataFrame,
                        kind: str = "PubChem", threshold: float = FP.VARIANCE_THRESHOLD
                        ) -> tuple[DataFrame, list[str]]:
    """(activity_id, features, label) rows and the kept feature names in order."""
    rows, _ = TR.training_set(records, fingerprints, molecules, kind)
    rows = sinks.materialise(rows, "training-rows")
    kept = FP.variance_filter(FP.feature_variance(rows, kind), threshold).orderBy("pos").collect()
    bits = [r["bit"] for r in kept]
    return sinks.materialise(TR.assemble_features(rows, bits), "vectors"), [r["feature"] for r in kept]


def structure_bits(smiles_col: str = "smiles"):
    """Hashed shingle buckets of a structure, used as its on-bits."""
    return S.hashed_buckets(S.shingles(F.col(smiles_col)), FP.KIND_WIDTH[STRUCTURE_KIND])


def structure_vectors(rows: DataFrame, smiles_col: str, label_col: str, id_col: str,
                      threshold: float = FP.VARIANCE_THRESHOLD) -> tuple[DataFrame, list[str]]:
    """Training vectors from structure strings: kept shingle buckets plus the label."""
    base = sinks.materialise(
        rows.select(F.col(id_col).alias("activity_id"), structure_bits(smiles_col).alias("on_bits"),
                    F.col(label_col).cast("double").alias("pic50")), "structure-rows")
    kept = FP.variance_filter(FP.feature_variance(base, STRUCTURE_KIND), threshold).orderBy("pos").collect()
    bits = [r["bit"] for r in kept]
    return sinks.materialise(TR.assemble_features(base, bits), "vectors"), [r["feature"] for r in kept]


def split_rows(rows: DataFrame, test_size: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    split = TR.holdout_split(rows, test_size, seed)
    tagged = sinks.materialise(rows.join(split, "activity_id"), "split-rows")
    return (tagged.where(F.col("split") == "train").drop("split"),
            tagged.where(F.col("split") == "test").drop("split"))


def fit(model_kind: str, rows: DataFrame, params: dict | None = None):
    """Fit a model on the rows whose label is finite."""
    params = params or {}
    rows = M.compact(M.trainable(rows))
    if model_kind == "forest":
        return M.forest(**params).fit(M.with_vectors(rows))
    if model_kind == "boosted":
        return M.boosted(**params).fit(M.with_vectors(rows))
    if model_kind == "stacked":
        return M.fit_stacked(rows, **params)
    raise ValueError(f"unknown model kind {model_kind!r}")


def train_and_predict(rows: DataFrame, model_kind: str, params: dict | None = None) -> DataFrame:
    """Fit on the train part; activity_id, split, label, prediction for every row."""
    train, test = split_rows(rows)
    model = fit(model_kind, train, params)
    out = None
    for name, part in (("train", train), ("test", test)):
        p = M.predictions(model, part).select("activity_id", F.lit(name).alias("split"),
                                              F.col("actual").alias("label"),
                                              F.col("predicted").alias("prediction"))
        out = p if out is None else out.unionByName(p)
    return out


def top_features(model, names: list[str], n: int = 10) -> list[tuple[int, str, float]]:
    ranked = sorted(M.feature_importance(model, names), key=lambda t: (-t[1], t[0]))[:n]
    return [(i + 1, name, imp) for i, (name, imp) in enumerate(ranked)]


def train_potency_model(spark: SparkSession, rows: DataFrame, names: list[str], out_dir: str,
                        model_kind: str = "forest", grid: dict | None = None, k: int = 5,
                        use_best: bool = True) -> DataFrame:
    """Split, tune, cross-validate, fit, evaluate and store a model; returns the metric report.

    Report rows: stage (tuning, cross_validation, holdout), fold (-1 for
    means and hold-out), metric, value. The model and its ordered feature
    list are written together to ``out_dir/model``.
    """
    if model_kind not in M.MODEL_KINDS:
        raise ValueError(f"stored models are {sorted(M.MODEL_KINDS)}")
    train, test = split_rows(rows)
    if grid and model_kind == "stacked":
        raise ValueError("the stacked model has no grid; tune its learners one by one")
    estimator = M.forest() if model_kind == "forest" else M.boosted()
    sinks.write_table(M.untrainable(rows), f"{out_dir}/left_out")
    params = {}
    report = []
    if grid:
        results, best = M.grid_search(train, estimator, grid, k)
        sinks.write_table(results, f"{out_dir}/grid_results")
        if use_best:
            params = best
        report.append(results.where(F.col("rank") == 1).select(
            F.lit("tuning").alias("stage"), F.lit(-1).alias("fold"), F.lit("mse").alias("metric"),
            F.col("mean_mse").alias("value")))
    cv = M.cross_validate(train, lambda r: fit(model_kind, r, params), k)
    report.append(cv.select(F.lit("cross_validation").alias("stage"), "fold", "metric", "value"))
    model = fit(model_kind, train, params)
    hold = M.holdout_metrics(model, test)
    report.append(hold.select(F.lit("holdout").alias("stage"), F.lit(-1).alias("fold"), "metric", "value"))
    M.save_model(spark, model, model_kind, names, f"{out_dir}/model")
    out = report[0]
    for extra in report[1:]:
        out = out.unionByName(extra)
    sinks.write_table(out, f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def train_structure_model(spark: SparkSession, scored: DataFrame, model_name: str, out_dir: str,
                          model_kind: str = "forest") -> str:
    """Learn a model's scores from structure strings and store it (a scorer for new structures).

    The training rows are the model's current node scores (latest per structure).
    """
    from assaylake.operators import nodes as N
    nodes = N.upsert_nodes(scored, model_name)
    rows, names = structure_vectors(nodes, "node_id", "pic50", "ord")
    model = fit(model_kind, rows)
    M.save_model(spark, model, model_kind, names, out_dir)
    return out_dir


def propose_from_start(runs: DataFrame, fragments: DataFrame, seed: int = 42) -> DataFrame:
    """Edits proposed from each run's start structure for every lane and planned iteration."""
    bases = (R.lane_start_states(runs)
             .join(runs.where(F.col("iterations") > 0).select("run_id", "iterations"), "run_id")
             .select("run_id", "lane", F.explode(F.sequence(F.lit(1), F.col("iterations"))).alias("iteration"),
                     "base_smiles"))
    return ED.propose_edits(bases, fragments, seed).select(
        "run_id", "lane", "iteration", "base_smiles", "edit", "smiles", "changed")


def optimise_leads(spark: SparkSession, runs: DataFrame, fragments: DataFrame, scorers: dict[str, str],
                   out_dir: str, policy: R.AcceptancePolicy = R.AcceptancePolicy(), seed: int = 42) -> DataFrame:
    """Closed loop over all runs and lanes at once: propose, score, accept.

    ``scorers`` maps model_name to a stored structure model; a run whose model
    has none is an error. Writes the log of proposals and the final, local-optima
    and optimized result sets, and returns the results.
    """
    runs = runs.select("run_id", "model_name", "start_smiles", "start_score", "lanes", "iterations")
    without = runs.where(~F.col("model_name").isin(list(scorers))).first()
    if without or not scorers:
        raise ValueError(f"no scorer is stored for the model of run {without and without['run_id']}")
    library = ED.fragment_library(fragments)
    logs = [search_lanes(runs.where(F.col("model_name") == name), library, load_scorer(spark, path), policy, seed)
            for name, path in sorted(scorers.items())]
    log = spark.read.parquet(sinks.write_table(reduce(DataFrame.unionByName, logs), f"{out_dir}/proposals"))
    return jobs.replay_optimiser_runs(spark, runs, log, out_dir)
