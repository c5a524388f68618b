"""Ready-to-run queries over a folder of tables: ``fn(spark, root) -> DataFrame``.

Each function reads the tables it needs from ``root`` and applies one
operator or job with the default parameters below. The ``*_SQL`` constants
state the same results for DuckDB over the same tables, so every query that
has an exact answer can be checked against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions import structures as S
from assaylake.operators import accuracy as AC
from assaylake.operators import curation as C
from assaylake.operators import families
from assaylake.operators import fingerprints as FP
from assaylake.operators import molfiles as MF
from assaylake.operators import network as NET
from assaylake.operators import nodes as N
from assaylake.operators import potency as PO
from assaylake.operators import replay as R
from assaylake.operators import scoring as SC
from assaylake.operators import similarity as SIM
from assaylake.operators import targets as TG
from assaylake.operators import training as TR
from assaylake.plans import upkeep
from assaylake.sources.tables import Tables

# Default parameters: the example target and model of the catalogue, the
# PubChem fingerprint kind, a network of 100 nodes and a similarity cut of 0.8.
DEFAULTS = {
    "target_id": "TGT000000025",
    "model_name": "kin_stack_v3",
    "kind": "PubChem",
    "term": "tau",
    "size": 20,
    "target_size": 100,
    "t": 0.8,
    "changed_share": 0.1,
}


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- activities ----------------------------------------------------------------

def current_activities(spark: SparkSession, root: str) -> DataFrame:
    return C.current_activities(_tables(spark, root).activities)


def scan_activities(spark: SparkSession, root: str) -> DataFrame:
    return C.scan_activities(_tables(spark, root).activities, DEFAULTS["target_id"])


def count_by_target(spark: SparkSession, root: str) -> DataFrame:
    return C.count_by_target(_tables(spark, root).activities)


def parse_standard_value(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return C.parse_standard_value(C.current_activities(t.activities, ["activity_id", "standard_value", "loaded_at"]))


def label_activity(spark: SparkSession, root: str) -> DataFrame:
    return C.label_activity(_tables(spark, root).activities)


def potency_from_value(spark: SparkSession, root: str) -> DataFrame:
    return C.potency_from_value(_tables(spark, root).activities)


def curate_potency(spark: SparkSession, root: str) -> DataFrame:
    return C.curate_potency(_tables(spark, root).activities)


def consensus_potency(spark: SparkSession, root: str) -> DataFrame:
    return PO.consensus_potency(C.curate_potency(_tables(spark, root).activities))


def activity_cliffs(spark: SparkSession, root: str) -> DataFrame:
    return PO.activity_cliffs(consensus_potency(spark, root), fingerprint_similarity_join(spark, root))


def attach_descriptors(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return C.attach_descriptors(C.curate_potency(t.activities), t.molecules)


def search_targets(spark: SparkSession, root: str) -> DataFrame:
    return TG.search_targets(_tables(spark, root).assay_targets, DEFAULTS["term"])


def target_potency_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return TG.target_potency_profile(t.activities, t.assay_targets)


# --- molecules and structures -------------------------------------------------

def druglike_rules(spark: SparkSession, root: str) -> DataFrame:
    m = _tables(spark, root).molecules
    return m.select("molecule_id", S.druglike_rules_passed(
        F.col("mw"), F.col("logp"), F.col("num_h_donors"), F.col("num_h_acceptors")).alias("rules_passed"))


def drop_fragmented(spark: SparkSession, root: str) -> DataFrame:
    m = _tables(spark, root).molecules
    return m.where(S.is_single_fragment(F.col("canonical_smiles"))).select("molecule_id", "canonical_smiles")


def largest_fragment(spark: SparkSession, root: str) -> DataFrame:
    m = _tables(spark, root).molecules
    return m.select("molecule_id", S.largest_fragment(F.col("canonical_smiles")).alias("fragment"))


def structure_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return N.structure_duplicates(_tables(spark, root).molecules)


def valid_structures(spark: SparkSession, root: str) -> DataFrame:
    p = _tables(spark, root).proposals
    return p.select("smiles").distinct().select("smiles", S.valid_structure(F.col("smiles")).alias("valid"))


def shingle_features(spark: SparkSession, root: str) -> DataFrame:
    return SIM.shingle_features(_tables(spark, root).molecules)


def hashed_features(spark: SparkSession, root: str) -> DataFrame:
    return SIM.hashed_features(_tables(spark, root).molecules)


def similarity_join(spark: SparkSession, root: str) -> DataFrame:
    return SIM.similarity_join(_tables(spark, root).molecules, DEFAULTS["t"])


def similarity_join_approx(spark: SparkSession, root: str) -> DataFrame:
    return SIM.similarity_join_approx(_tables(spark, root).molecules, DEFAULTS["t"])


# --- molecule files ------------------------------------------------------------

def parse_molecule_lines(spark: SparkSession, root: str) -> DataFrame:
    return MF.parse_molecule_lines(_tables(spark, root).molecule_lines)


def validate_molecule_files(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import jobs
    return jobs.validate_molecule_files(spark, _tables(spark, root).molecule_lines, _work(spark, "validate_molecule_files"))


# --- fingerprints and training tables ------------------------------------------

def latest_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return FP.latest_fingerprints(_tables(spark, root).fingerprints)


def reconcile_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return FP.reconcile_fingerprints(t.molecules, t.fingerprints, DEFAULTS["kind"])


def strict_feature_align(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return FP.strict_feature_align(FP.latest_fingerprints(t.fingerprints), t.model_features,
                                   DEFAULTS["model_name"])


def fill_feature_align(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return FP.fill_feature_align(FP.latest_fingerprints(t.fingerprints), t.model_features,
                                 DEFAULTS["model_name"])


def fingerprint_similarity_join(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return SIM.fingerprint_similarity_join(FP.latest_fingerprints(t.fingerprints), DEFAULTS["kind"], DEFAULTS["t"])


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    rows, _ = TR.training_set(TR.target_records(t.activities, DEFAULTS["target_id"]),
                              t.fingerprints, t.molecules, DEFAULTS["kind"])
    return rows


def feature_variance(spark: SparkSession, root: str) -> DataFrame:
    return FP.feature_variance(training_rows(spark, root), DEFAULTS["kind"])


def variance_filter(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.sinks import tables as sinks
    path = sinks.write_table(FP.variance_filter(feature_variance(spark, root)), f"{_work(spark, 'variance_filter')}/features")
    return spark.read.parquet(path)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    rows = training_rows(spark, root).cache()
    bits = TR.kept_bits(FP.variance_filter(FP.feature_variance(rows, DEFAULTS["kind"])))
    return TR.assemble_features(rows, bits)


def contiguous_folds(spark: SparkSession, root: str) -> DataFrame:
    return TR.contiguous_folds(training_rows(spark, root))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return TR.holdout_split(training_rows(spark, root))


# --- predictions and nodes ------------------------------------------------------

def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return N.upsert_nodes(_tables(spark, root).scored_compounds, DEFAULTS["model_name"])


def upsert_nodes(spark: SparkSession, root: str) -> DataFrame:
    return _nodes(spark, root)


def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    return N.dedup_exact(_tables(spark, root).scored_compounds, DEFAULTS["model_name"])


def best_molecule(spark: SparkSession, root: str) -> DataFrame:
    return N.best_molecule(_tables(spark, root).scored_compounds)


def quartile_cuts(spark: SparkSession, root: str) -> DataFrame:
    return N.quartile_cuts(_nodes(spark, root))


def potency_strata(spark: SparkSession, root: str) -> DataFrame:
    nodes = _nodes(spark, root).cache()
    return N.potency_strata(nodes, N.quartile_cuts(nodes))


def stratum_counts(spark: SparkSession, root: str) -> DataFrame:
    return N.stratum_counts(potency_strata(spark, root))


def sample_balanced(spark: SparkSession, root: str) -> DataFrame:
    return N.sample_balanced(potency_strata(spark, root), DEFAULTS["target_size"], seed=42)


def sample_top_potency(spark: SparkSession, root: str) -> DataFrame:
    return N.sample_top_potency(_nodes(spark, root), DEFAULTS["target_size"])


def potency_percentile(spark: SparkSession, root: str) -> DataFrame:
    return N.potency_percentile(_nodes(spark, root))


def colour_bin(spark: SparkSession, root: str) -> DataFrame:
    return potency_percentile(spark, root).select("node_id", N.colour_bin().alias("bin"))


def approx_quartile_cuts(spark: SparkSession, root: str) -> DataFrame:
    return N.approx_quartile_cuts(N.upsert_nodes(_tables(spark, root).scored_compounds))


def approx_potency_percentile(spark: SparkSession, root: str) -> DataFrame:
    return N.approx_potency_percentile(N.upsert_nodes(_tables(spark, root).scored_compounds))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return AC.prediction_accuracy(C.curate_potency(t.activities), t.scored_compounds)


def cv_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return AC.cv_metric_summary(C.curate_potency(t.activities), t.scored_compounds)


def fit_trend_line(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return AC.fit_trend_line(C.curate_potency(t.activities), t.scored_compounds)


# --- network over the top-potency sample ----------------------------------------

def _sample(spark: SparkSession, root: str) -> DataFrame:
    return N.sample_top_potency(_nodes(spark, root), DEFAULTS["target_size"]).cache()


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return SIM.node_pairs(_sample(spark, root)).cache()


def node_pairs(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root)


def bag_tanimoto(spark: SparkSession, root: str) -> DataFrame:
    return SIM.bag_tanimoto(_pairs(spark, root))


def sample_top_pairs(spark: SparkSession, root: str) -> DataFrame:
    return NET.sample_top_pairs(_pairs(spark, root), DEFAULTS["target_size"]).select("src", "dst", "similarity")


def _merged(spark: SparkSession, root: str) -> DataFrame:
    pairs = _pairs(spark, root)
    return NET.merge_pair_scores(pairs, NET.sample_top_pairs(pairs, DEFAULTS["target_size"]))


def merge_pair_scores(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root).select("src", "dst", "tan_sim", "bag_sim")


def hybrid_weight(spark: SparkSession, root: str) -> DataFrame:
    return NET.hybrid_weight(_merged(spark, root)).select("src", "dst", "weight")


def edge_budget(spark: SparkSession, root: str) -> DataFrame:
    return NET.edge_budget(_pairs(spark, root))


def _edges(spark: SparkSession, root: str) -> DataFrame:
    merged = _merged(spark, root).cache()
    n_keep = NET.edge_budget(merged).first()["n_keep"]
    return NET.select_edges(NET.hybrid_weight(merged), n_keep)


def select_edges(spark: SparkSession, root: str) -> DataFrame:
    return _edges(spark, root).select("src", "dst", "weight")


def network_tables(spark: SparkSession, root: str) -> DataFrame:
    return NET.network_nodes(_sample(spark, root), _edges(spark, root))


def pair_density(spark: SparkSession, root: str) -> DataFrame:
    sample = _sample(spark, root)
    return NET.pair_density(sample, SIM.node_pairs(sample))


# --- optimiser runs ---------------------------------------------------------------

def lane_start_states(spark: SparkSession, root: str) -> DataFrame:
    return R.lane_start_states(_tables(spark, root).optimiser_runs)


def lane_step_join(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return R.lane_step_join(t.optimiser_runs, t.proposals)


def lane_trajectories(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return R.lane_trajectories(t.optimiser_runs, t.proposals)


def optimiser_run_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    runs = t.optimiser_runs
    return R.optimiser_run_summary(runs, R.replay_optimiser_runs(runs, t.proposals))


# --- reference SQL with the default parameters --------------------------------------

def _p(sql: str) -> str:
    return sql.format(**DEFAULTS)


_TOP = N.TOP_POTENCY_NODES_SQL
_PAIRS = NET.node_pairs_sql(_TOP)
_MERGED = NET.merged_scores_sql(_PAIRS)
_EDGES = NET.selected_edges_sql(_PAIRS, _MERGED, "tan_sim")

CURRENT_ACTIVITIES_SQL = C.CURRENT_ACTIVITIES_SQL
SCAN_ACTIVITIES_SQL = _p(C.RAW_TARGET_IC50_SQL)
COUNT_BY_TARGET_SQL = C.IC50_COUNTS_SQL
PARSE_STANDARD_VALUE_SQL = C.PARSED_VALUE_SQL
LABEL_ACTIVITY_SQL = C.LABELLED_ACTIVITIES_SQL
POTENCY_FROM_VALUE_SQL = C.CAPPED_POTENCY_SQL
CURATE_POTENCY_SQL = C.CURATED_POTENCY_SQL
CONSENSUS_POTENCY_SQL = PO.CONSENSUS_POTENCY_SQL
ACTIVITY_CLIFFS_SQL = _p(PO.activity_cliffs_sql(SIM.FINGERPRINT_SIMILARITY_PAIRS_SQL))
APPLICABILITY_DOMAIN_SQL = upkeep.applicability_domain_sql(MF.PARSED_LINES_SQL)
RETRAIN_ON_NEW_RECORDS_SQL = upkeep.RETRAINING_REPORT_SQL.format(share=DEFAULTS["changed_share"])
SCORE_WITH_STORED_MODELS_SQL = SC.stored_scores_sql(MF.PARSED_LINES_SQL)
ATTACH_DESCRIPTORS_SQL = C.POTENCY_WITH_DESCRIPTORS_SQL
SEARCH_TARGETS_SQL = _p(TG.MATCHING_TARGETS_SQL)
SCOUT_TARGETS_SQL = _p(TG.SCOUTED_TARGETS_SQL)
TARGET_POTENCY_PROFILE_SQL = TG.TARGET_PROFILE_SQL
DRUGLIKE_RULES_SQL = S.DRUGLIKE_RULES_SQL
DROP_FRAGMENTED_SQL = S.SINGLE_FRAGMENT_MOLECULES_SQL
LARGEST_FRAGMENT_SQL = S.LARGEST_FRAGMENT_SQL
STRUCTURE_DUPLICATES_SQL = N.DUPLICATED_STRUCTURES_SQL
SHINGLE_FEATURES_SQL = SIM.SHINGLE_SETS_SQL
SIMILARITY_JOIN_SQL = _p(SIM.STRUCTURE_SIMILARITY_PAIRS_SQL)
FINGERPRINT_SIMILARITY_JOIN_SQL = _p(SIM.FINGERPRINT_SIMILARITY_PAIRS_SQL)
PARSE_MOLECULE_LINES_SQL = MF.PARSED_LINES_SQL
LATEST_FINGERPRINTS_SQL = FP.LATEST_FINGERPRINTS_SQL
RECONCILE_FINGERPRINTS_SQL = _p(FP.FINGERPRINT_RECONCILIATION_SQL)
STRICT_FEATURE_ALIGN_SQL = _p(FP.ALIGNED_FEATURES_SQL)
FILL_FEATURE_ALIGN_SQL = _p(FP.ALIGNED_FEATURES_SQL)
TRAINING_ROWS_SQL = _p(TR.TRAINING_ROWS_SQL)
FEATURE_VARIANCE_SQL = _p(TR.BIT_VARIANCE_SQL)
VARIANCE_FILTER_SQL = _p(TR.KEPT_BITS_SQL)
ASSEMBLE_FEATURES_SQL = _p(TR.TRAINING_VECTORS_SQL)
CONTIGUOUS_FOLDS_SQL = _p(TR.CONTIGUOUS_FOLDS_SQL)
UPSERT_NODES_SQL = _p(N.UPSERTED_NODES_SQL)
DEDUP_EXACT_SQL = _p(N.DISTINCT_SCORES_SQL)
BEST_MOLECULE_SQL = N.BEST_PER_MODEL_SQL
QUARTILE_CUTS_SQL = _p(N.NODE_QUARTILES_SQL)
POTENCY_STRATA_SQL = _p(N.NODE_LEVELS_SQL)
STRATUM_COUNTS_SQL = _p(N.LEVEL_COUNTS_SQL)
SAMPLE_TOP_POTENCY_SQL = _p(_TOP)
POTENCY_PERCENTILE_SQL = _p(N.NODE_PERCENTILES_SQL)
COLOUR_BIN_SQL = _p(N.NODE_COLOUR_BINS_SQL)
PREDICTION_ACCURACY_SQL = AC.accuracy_sql(C.CURATED_POTENCY_SQL)
CV_METRIC_SUMMARY_SQL = AC.cv_summary_sql(C.CURATED_POTENCY_SQL)
FIT_TREND_LINE_SQL = AC.trend_sql(C.CURATED_POTENCY_SQL)
NODE_PAIRS_SQL = _p(_PAIRS)
BAG_TANIMOTO_SQL = _p(NET.pair_bag_sql(_PAIRS))
SAMPLE_TOP_PAIRS_SQL = _p(f"SELECT src, dst, similarity FROM ({NET.top_pairs_sql(_PAIRS)})")
MERGE_PAIR_SCORES_SQL = _p(f"SELECT src, dst, tan_sim, bag_sim FROM ({_MERGED})")
HYBRID_WEIGHT_SQL = _p(f"SELECT src, dst, tan_sim AS weight FROM ({_MERGED})")
EDGE_BUDGET_SQL = _p(NET.budget_sql(_PAIRS))
SELECT_EDGES_SQL = _p(_EDGES)
NETWORK_TABLES_SQL = _p(NET.network_nodes_sql(_TOP, _EDGES))
PAIR_DENSITY_SQL = _p(NET.density_sql(_TOP, _PAIRS))
BUILD_SIMILARITY_NETWORK_SQL = _p(NET.network_edges_sql(NET.SINGLE_FRAGMENT_TOP_NODES_SQL))
LANE_START_STATES_SQL = R.LANE_START_STATES_SQL
LANE_STEP_JOIN_SQL = R.FIRST_STEP_SQL
EXPORT_MOLECULE_FILE_SQL = "SELECT molecule_id, canonical_smiles || chr(9) || molecule_id AS line FROM molecules"
CURATE_TARGET_RECORDS_SQL = _p(C.TARGET_CURATED_POTENCY_SQL)
BUILD_TRAINING_SET_SQL = TRAINING_ROWS_SQL


# --- jobs that write their stages below the session's checkpoint folder -------------

def _work(spark: SparkSession, name: str) -> str:
    from assaylake.session import fresh_work_dir
    return fresh_work_dir(spark, name)


def curate_target_records(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import jobs
    return jobs.curate_target_records(spark, _tables(spark, root).activities, DEFAULTS["target_id"],
                                      _work(spark, "curate_target_records"))


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import jobs
    t = _tables(spark, root)
    out = _work(spark, "build_training_set")
    records = jobs.curate_target_records(spark, t.activities, DEFAULTS["target_id"], f"{out}/curation")
    return jobs.build_training_set(spark, records, t.fingerprints, t.molecules, out, DEFAULTS["kind"])


def scout_targets(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import jobs
    t = _tables(spark, root)
    return jobs.scout_targets(spark, t.assay_targets, t.activities, DEFAULTS["term"],
                              _work(spark, "scout_targets"), DEFAULTS["size"])


def replay_optimiser_runs(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import jobs
    t = _tables(spark, root)
    return jobs.replay_optimiser_runs(spark, t.optimiser_runs, t.proposals, _work(spark, "replay"))


def optimiser_networks(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import jobs
    return jobs.optimiser_networks(spark, _tables(spark, root).optimiser_runs, replay_optimiser_runs(spark, root),
                                   _work(spark, "optimiser_networks"), DEFAULTS["target_size"])


def export_molecule_file(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import jobs
    return jobs.export_molecule_file(spark, _tables(spark, root).molecules, _work(spark, "export"))


def score_with_stored_models(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import jobs
    t = _tables(spark, root)
    models = SC.load_models(t.stored_models, t.model_members, t.model_leaves, t.model_features)
    return jobs.score_with_stored_models(spark, t.molecule_lines, t.structure_fingerprints, models,
                                         _work(spark, "stored_scores"))


def family_split(spark: SparkSession, root: str) -> DataFrame:
    latest = FP.latest_fingerprints(_tables(spark, root).fingerprints)
    members = SIM.fingerprint_families(latest, DEFAULTS["kind"], DEFAULTS["t"])
    return families.split_families(members).select("molecule_id", "family", "n_members", "split")


def applicability_domain(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return upkeep.applicability_domain(t.molecule_lines, t.stored_models, t.activities)


def retrain_on_new_records(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return upkeep.retrain_on_new_records(spark, t.stored_models, t.model_features, t.activities, t.fingerprints,
                                         _work(spark, "refitted_models"), DEFAULTS["changed_share"])


def build_similarity_network(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import jobs
    _, edges = jobs.build_similarity_network(
        spark, _tables(spark, root).scored_compounds, DEFAULTS["model_name"],
        _work(spark, "network"), DEFAULTS["target_size"])
    return edges


def write_network_snapshot(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import jobs
    work = _work(spark, "snapshot")
    return jobs.write_network_snapshot(spark, _tables(spark, root).scored_compounds,
                                       DEFAULTS["model_name"], "performance", f"{work}/snapshots",
                                       f"{work}/build", DEFAULTS["target_size"])


WRITE_NETWORK_SNAPSHOT_SQL = _p(
    "SELECT '{model_name}' AS model_name, 'performance' AS strategy, 1 AS version, src, dst, similarity FROM ("
    + NET.network_edges_sql(NET.SINGLE_FRAGMENT_TOP_NODES_SQL).replace("{", "{{").replace("}", "}}")
    .replace("{{model_name}}", "{model_name}").replace("{{target_size}}", "{target_size}") + ")")


# --- models ---------------------------------------------------------------------------
# Small default search grid for the forest (number of trees x depth).
FOREST_GRID = {"numTrees": [50, 100], "maxDepth": [10, 30]}


def _vectors(spark: SparkSession, root: str):
    from assaylake.plans import modelling as MD
    t = _tables(spark, root)
    records = TR.target_records(t.activities, DEFAULTS["target_id"])
    return MD.fingerprint_vectors(records, t.fingerprints, t.molecules, DEFAULTS["kind"])


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import modelling as MD
    rows, _ = _vectors(spark, root)
    return MD.train_and_predict(rows, "forest")


def train_boosted(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import modelling as MD
    rows, _ = _vectors(spark, root)
    return MD.train_and_predict(rows, "boosted")


def train_stacked(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import modelling as MD
    rows, _ = _vectors(spark, root)
    return MD.train_and_predict(rows, "stacked")


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.operators import models as M
    from assaylake.plans import modelling as MD
    rows, _ = _vectors(spark, root)
    train, _ = MD.split_rows(rows)
    results, _ = M.grid_search(train, M.forest(), FOREST_GRID)
    return results


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.operators import models as M
    from assaylake.plans import modelling as MD
    from assaylake.sinks import tables as sinks
    rows, _ = _vectors(spark, root)
    train, _ = MD.split_rows(rows)
    out = f"{_work(spark, 'cross_validate')}/metrics"
    sinks.write_table(M.cross_validate(train, lambda r: MD.fit("forest", r)), out)
    return spark.read.parquet(out)


def evaluate_holdout(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.operators import models as M
    from assaylake.plans import modelling as MD
    from assaylake.sinks import tables as sinks
    rows, _ = _vectors(spark, root)
    train, test = MD.split_rows(rows)
    out = f"{_work(spark, 'evaluate_holdout')}/metrics"
    sinks.write_table(M.holdout_metrics(MD.fit("forest", train), test), out)
    return spark.read.parquet(out)


def top_features(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import modelling as MD
    rows, names = _vectors(spark, root)
    train, _ = MD.split_rows(rows)
    ranked = MD.top_features(MD.fit("forest", train), names, 10)
    return spark.createDataFrame(ranked, "rank int, feature string, importance double")


def save_load_model(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.operators import models as M
    from assaylake.plans import modelling as MD
    rows, names = _vectors(spark, root)
    model = MD.fit("forest", rows)
    path = M.save_model(spark, model, "forest", names, f"{_work(spark, 'model')}/stored")
    loaded, loaded_names = M.load_model(spark, path)
    if loaded_names != names:
        raise ValueError("stored feature list does not read back in order")
    vec = M.with_vectors(rows)
    before = model.transform(vec).select("activity_id", F.col("prediction").alias("pic50_before"))
    after = loaded.transform(vec).select("activity_id", F.col("prediction").alias("pic50_after"))
    return before.join(after, "activity_id")


def train_potency_model(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import modelling as MD
    rows, names = _vectors(spark, root)
    return MD.train_potency_model(spark, rows, names, _work(spark, "train_potency_model"),
                                  "forest", FOREST_GRID)


def _structure_model(spark: SparkSession, root: str, model_name: str) -> str:
    from assaylake.plans import modelling as MD
    return MD.train_structure_model(spark, _tables(spark, root).scored_compounds, model_name,
                                    f"{_work(spark, 'structure_model')}/{model_name}")


def score_molecule_files(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import jobs
    t = _tables(spark, root)
    chosen = F.col("model_name") == DEFAULTS["model_name"]
    models = SC.load_models(*[table.where(chosen) for table in (t.stored_models, t.model_members, t.model_leaves, t.model_features)])
    return jobs.score_with_stored_models(spark, t.molecule_lines, t.structure_fingerprints, models,
                                         _work(spark, "score_molecule_files")).drop("model_name")


SCORE_MOLECULE_FILES_SQL = f"""
SELECT file_id, line_no, molecule_id, smiles, pic50 FROM ({SCORE_WITH_STORED_MODELS_SQL})
WHERE model_name = '{DEFAULTS["model_name"]}'
"""


def propose_edits(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import modelling as MD
    t = _tables(spark, root)
    return MD.propose_from_start(t.optimiser_runs, t.edit_fragments)


def optimise_leads(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import modelling as MD
    t = _tables(spark, root)
    runs = t.optimiser_runs
    names = [r["model_name"] for r in runs.select("model_name").distinct().collect()]
    scorers = {name: _structure_model(spark, root, name) for name in names}
    return MD.optimise_leads(spark, runs, t.edit_fragments, scorers, _work(spark, "optimise_leads"))


def discover_leads(spark: SparkSession, root: str) -> DataFrame:
    from assaylake.plans import discovery
    return discovery.discover_leads(spark, _tables(spark, root), DEFAULTS["term"], _work(spark, "discover_leads"))
