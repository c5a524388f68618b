"""End-to-end jobs that chain operators and persist every stage.

Each job takes its input DataFrames and an output folder, writes its stage
tables there and returns its main result read back from what it wrote, so
later steps start from a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.functions import structures as S
from assaylake.functions import values as V
from assaylake.operators import curation as C
from assaylake.operators import molfiles as MF
from assaylake.operators import network as NET
from assaylake.operators import nodes as N
from assaylake.operators import replay as R
from assaylake.operators import scoring as SC
from assaylake.operators import similarity as SIM
from assaylake.operators import targets as TG
from assaylake.operators import training as TR
from assaylake.sinks import tables as sinks
from assaylake.sources.files import NETWORK_TYPES


def curate_target_records(spark: SparkSession, activities: DataFrame, target_id: str, out_dir: str,
                          cap: float = V.VALUE_CAP) -> DataFrame:
    """Curation of one target with every stage written.

    raw: current IC50 records of the target; labelled: parseable records with
    their class (intermediates included); quarantine: null or unparseable
    values with the reason; potency: capped pIC50 of active/inactive records.
    """
    C.require_columns(activities, C.REQUIRED_FOR_CURATION)
    current = C.current_activities(C.deliveries_of_target(activities, target_id))
    raw = current.where((F.col("target_id") == F.lit(target_id)) & V.is_ic50(F.col("standard_type")))
    sinks.write_table(raw, f"{out_dir}/raw")
    raw = spark.read.parquet(f"{out_dir}/raw")
    parsed = raw.withColumn("value", V.parsed_value(F.col("standard_value"))).withColumn(
        "status", V.value_status(F.col("standard_value")))
    quarantine = parsed.where(F.col("value").isNull()).select(
        "activity_id", "standard_value", F.col("status").alias("reason"))
    sinks.write_table(quarantine, f"{out_dir}/quarantine")
    labelled = parsed.where(F.col("value").isNotNull()).select(
        "activity_id", "molecule_id", "canonical_smiles", "value",
        V.activity_class(F.col("value")).alias("bioactivity_class"))
    sinks.write_table(labelled, f"{out_dir}/labelled")
    potency = C.curate_labelled(spark.read.parquet(f"{out_dir}/labelled"), cap).select(
        "activity_id", "molecule_id", "canonical_smiles", "bioactivity_class", "pic50")
    sinks.write_table(potency, f"{out_dir}/potency")
    return spark.read.parquet(f"{out_dir}/potency")


def build_training_set(spark: SparkSession, records: DataFrame, fingerprints: DataFrame,
                       molecules: DataFrame, out_dir: str, kind: str = "PubChem") -> DataFrame:
    """Training table of one target's records; records without a fingerprint are reported."""
    rows, without = TR.training_set(records, fingerprints, molecules, kind)
    sinks.write_table(without, f"{out_dir}/without_fingerprint")
    sinks.write_table(rows, f"{out_dir}/training")
    return spark.read.parquet(f"{out_dir}/training")


def scout_targets(spark: SparkSession, targets: DataFrame, activities: DataFrame, term: str,
                  out_dir: str, size: int = 20) -> DataFrame:
    """Ranked target list for a search term, written as a table."""
    ranked = TG.scout_targets(targets, activities, term, size)
    sinks.write_table(ranked, f"{out_dir}/scouted_targets")
    return spark.read.parquet(f"{out_dir}/scouted_targets")


def replay_optimiser_runs(spark: SparkSession, runs: DataFrame, proposals: DataFrame,
                          out_dir: str) -> DataFrame:
    """final, local_optima and optimized result sets, written partitioned by kind."""
    results = R.replay_optimiser_runs(runs, proposals)
    sinks.write_table(results, f"{out_dir}/results", partition_by=["kind"])
    back = spark.read.parquet(f"{out_dir}/results")
    return back.select("run_id", "kind", "lane", "iteration", "smiles", "score")


def export_molecule_file(spark: SparkSession, molecules: DataFrame, out_dir: str) -> DataFrame:
    """Write the registry as a molecule file and return its lines read back."""
    path = MF.write_molecule_file(molecules, f"{out_dir}/molecules.smi")
    return MF.read_molecule_file(spark, path)


def network_nodes_of_model(scored: DataFrame, model_name: str) -> DataFrame:
    """Nodes of one model for a network: scored, single-fragment structures."""
    rows = scored.where(S.is_single_fragment(F.col("smiles")))
    return N.upsert_nodes(rows, model_name)


def build_similarity_network(spark: SparkSession, scored: DataFrame, model_name: str, out_dir: str,
                             target_size: int = 100, strategy: str = "performance",
                             method: str = "tanimoto", bias: float = 0.5, seed: int = 42
                             ) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of a model's similarity network, both written to out_dir.

    performance samples the most potent nodes; balanced takes an equal
    random quota from each potency level. Edges are the heaviest pairs
    within the edge budget; pairs without a similarity come last.
    """
    nodes = network_nodes_of_model(scored, model_name).cache()
    if strategy == "performance":
        sample = N.sample_top_potency(nodes, target_size)
    elif strategy == "balanced":
        strata = N.potency_strata(nodes, N.quartile_cuts(nodes))
        sample = N.sample_balanced(strata, target_size, seed).select("node_id", "pic50", "ord")
    else:
        raise ValueError(f"unknown sampling strategy {strategy!r}")
    sample = sample.cache()
    if sample.count() < 2:
        raise ValueError("a network needs at least two nodes")
    pairs = SIM.node_pairs(sample).cache()
    top = NET.sample_top_pairs(pairs, target_size)
    merged = NET.merge_pair_scores(pairs, top).cache()
    n_keep = NET.edge_budget(merged).first()["n_keep"]
    weighted = NET.hybrid_weight(merged, method, bias)
    edges = (NET.heaviest_pairs(weighted, n_keep)
             .select("src", "dst", F.col("weight").alias("similarity")))
    sinks.write_table(edges, f"{out_dir}/edges")
    edges = spark.read.parquet(f"{out_dir}/edges")
    node_table = NET.network_nodes(sample, edges.withColumnRenamed("similarity", "weight"))
    sinks.write_table(node_table, f"{out_dir}/nodes")
    return spark.read.parquet(f"{out_dir}/nodes"), edges


def write_network_snapshot(spark: SparkSession, scored: DataFrame, model_name: str, strategy: str,
                           snapshot_root: str, work_dir: str, target_size: int = 100) -> DataFrame:
    """Build a network, store it as a new snapshot version and load the latest edges back."""
    if strategy not in sinks.STRATEGIES:
        raise ValueError(f"unknown sampling strategy {strategy!r}")
    nodes, edges = build_similarity_network(spark, scored, model_name, work_dir, target_size, strategy)
    sinks.write_snapshot(spark, snapshot_root, model_name, strategy, nodes, edges)
    latest = sinks.load_snapshot(spark, snapshot_root, model_name, strategy, "edges")
    return latest.select("model_name", "strategy", "version", "src", "dst", "similarity")


def validate_molecule_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Line counts by problem for every file; blank and invalid lines are written to quarantine."""
    parsed = sinks.materialise(MF.parse_molecule_lines(lines), "parsed-lines")
    sinks.write_table(MF.quarantined_lines(lines, parsed), f"{out_dir}/quarantine")
    return MF.validate_molecule_files(lines, parsed)


def score_with_stored_models(spark: SparkSession, lines: DataFrame, fingerprints: DataFrame,
                             models: list[SC.StoredModel], out_dir: str) -> DataFrame:
    """Predictions of all stored models for every molecule line, written and read back."""
    scores = SC.score_lines(MF.parse_molecule_lines(lines), fingerprints, models)
    return spark.read.parquet(sinks.write_table(scores, f"{out_dir}/predictions"))


def optimiser_networks(spark: SparkSession, runs: DataFrame, results: DataFrame, out_dir: str,
                       target_size: int = 100) -> DataFrame:
    """Similarity networks of each model's optimiser results, one of its optima and one of its optimized compounds.

    ``results`` are replay rows. Writes the nodes (isolated ones too), the edges
    and the networks with fewer than two nodes, which have no edges. Every
    network is bounded by ``target_size`` nodes before its pairs are formed.
    """
    network = ["model_name", "network_type"]
    types = F.create_map(*[F.lit(x) for name, kind in NETWORK_TYPES.items() for x in (kind, name)])
    rows = (results.where(F.col("kind").isin(*NETWORK_TYPES.values()) & S.is_single_fragment(F.col("smiles")))
            .join(runs.select("run_id", "model_name"), "run_id")
            .select("model_name", types[F.col("kind")].alias("network_type"), F.col("smiles").alias("node_id"),
                    "score", F.struct("run_id", "iteration", "lane").alias("at")))
    nodes = rows.groupBy(*network, "node_id").agg(F.min("at").alias("at"), F.max_by("score", "at").alias("pic50"))
    best = Window.partitionBy(*network).orderBy(F.col("pic50").desc_nulls_last(), "at")
    top = nodes.withColumn("place", F.row_number().over(best)).where(F.col("place") <= target_size)
    numbered = top.select(*network, "node_id", "pic50",
                          F.row_number().over(Window.partitionBy(*network).orderBy("at")).alias("ord"))
    nodes = spark.read.parquet(sinks.write_table(numbered, f"{out_dir}/nodes"))
    sinks.write_table(nodes.groupBy(*network).count().where("count < 2"), f"{out_dir}/too_small")

    sound = nodes.where(S.valid_structure(F.col("node_id"))).withColumn("sh", S.shingles(F.col("node_id")))
    a, b = sound.alias("a"), sound.alias("b")
    pairs = (a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in network] + [F.col("a.ord") < F.col("b.ord")])
             .select(*[F.col(f"a.{c}") for c in network], F.col("a.node_id").alias("src"), F.col("b.node_id").alias("dst"),
                     F.col("a.ord").alias("src_ord"), F.col("b.ord").alias("dst_ord"),
                     S.tanimoto(F.col("a.sh"), F.col("b.sh")).alias("tan_sim")))
    bag = SIM.bag_tanimoto(pairs.select("src", "dst").distinct()).select("src", "dst", F.col("bag_similarity").alias("bag_sim"))
    weighted = pairs.join(bag, ["src", "dst"]).withColumn("weight", 0.5 * F.col("tan_sim") + 0.5 * F.col("bag_sim"))
    n = F.count(F.lit(1)).over(Window.partitionBy(*network))
    ranked = (weighted.withColumn("n_keep", F.floor(n * NET.kept_share(n)))
              .withColumn("place", F.row_number().over(Window.partitionBy(*network).orderBy(*NET.by_similarity("weight")))))
    edges = ranked.where("place <= n_keep").select(*network, "src", "dst", "tan_sim", "bag_sim", "weight")
    return spark.read.parquet(sinks.write_table(edges, f"{out_dir}/edges"))


def compare_snapshots(spark: SparkSession, snapshot_root: str, model_name: str, strategy: str,
                      older: int, newer: int) -> DataFrame:
    """Nodes and edges that only one of two stored versions of a network has; a missing version is an error."""
    def elements(version: int) -> DataFrame:
        nodes, edges = (sinks.load_snapshot(spark, snapshot_root, model_name, strategy, part, version)
                        for part in ("nodes", "edges"))
        return (nodes.select(F.lit("node").alias("element"), F.col("node_id").alias("src"), F.lit("").alias("dst"))
                .unionByName(edges.select(F.lit("edge").alias("element"), F.least("src", "dst").alias("src"),
                                          F.greatest("src", "dst").alias("dst"))))

    old, new = elements(older), elements(newer)
    changes = (new.subtract(old).withColumn("change", F.lit("added"))
               .unionByName(old.subtract(new).withColumn("change", F.lit("removed"))))
    return changes.select("element", "change", "src", "dst")
