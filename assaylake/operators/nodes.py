"""Node tables from batch predictions: upsert, sampling, strata and percentiles.

A node is one structure of one model with its current potency. Models can be
very unequal in size (one may hold a third of all predictions), so nothing
here sorts a whole model in one task: ranks and quantiles come from
``assaylake.operators.ranking`` and per-level samples use a top-k window
that Spark limits on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators import ranking

QUARTILES = [0.25, 0.5, 0.75]


def model_rows(scored: DataFrame, model_name: str | None) -> DataFrame:
    return scored if model_name is None else scored.where(F.col("model_name") == F.lit(model_name))


def upsert_nodes(scored: DataFrame, model_name: str | None = None) -> DataFrame:
    """One node per (model, structure): latest score wins, first position kept.

    The latest score is the one with the greatest (scored_at, score_id);
    ord is the smallest score_id among scored rows. Repeated structures
    are combined map-side before the shuffle.
    """
    rows = model_rows(scored, model_name).where(F.col("pic50").isNotNull())
    nodes = (rows.groupBy("model_name", "smiles")
             .agg(F.max_by("pic50", F.struct("scored_at", "score_id")).alias("pic50"),
                  F.min("score_id").alias("ord"))
             .withColumnRenamed("smiles", "node_id"))
    if model_name is not None:
        return nodes.select("node_id", "pic50", "ord")
    return nodes.select("model_name", "node_id", "pic50", "ord")


def dedup_exact(scored: DataFrame, model_name: str) -> DataFrame:
    """Distinct (smiles, pic50) of one model with the first score_id of each."""
    return (model_rows(scored, model_name)
            .groupBy("smiles", "pic50")
            .agg(F.min("score_id").alias("first_score_id")))


def best_molecule(scored: DataFrame) -> DataFrame:
    """Per model the row with the greatest pic50, ties to the smallest score_id."""
    rows = scored.where(F.col("pic50").isNotNull())
    best = rows.groupBy("model_name").agg(
        F.max_by(F.struct("score_id", "smiles", "pic50"),
                 F.struct("pic50", (-F.col("score_id")).alias("neg_id"))).alias("b"))
    return best.select("model_name", "b.score_id", "b.smiles", "b.pic50")


def quartile_cuts(nodes: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Exact, linearly interpolated 25/50/75 percentiles of node pic50.

    Values are counted per group and ranked bucket by bucket, so that no hot
    group is gathered in one task. Ungrouped input always gives one row (n = 0
    and null cuts when empty).
    """
    groups = list(group_cols or [])
    base = nodes.where(F.col("pic50").isNotNull())
    if not groups:
        base = base.withColumn("_one", F.lit(1))
    index = ranking.value_index(base, groups or ["_one"], "pic50")
    cuts = ranking.interpolated_quantiles(index, QUARTILES)
    if groups:
        return cuts.select(*groups, "n", "q1", "q2", "q3")
    one = nodes.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return (one.join(F.broadcast(cuts), "_one", "left")
            .select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "q1", "q2", "q3"))


def potency_strata(nodes: DataFrame, cuts: DataFrame) -> DataFrame:
    """Level 0..3 by the quartile cuts, upper bounds inclusive (ties share a level).

    ``cuts`` is the one-row result of ``quartile_cuts``; its three values are
    read once and applied as literals, so the node table is not joined.
    """
    row = cuts.select("q1", "q2", "q3").first()
    q1, q2, q3 = (row["q1"], row["q2"], row["q3"]) if row else (None, None, None)
    v = F.col("pic50")
    level = (F.when(v <= F.lit(q1), 0).when(v <= F.lit(q2), 1)
             .when(v <= F.lit(q3), 2).otherwise(3))
    return nodes.select("node_id", "pic50", "ord", level.cast("int").alias("level"))


def stratum_counts(strata: DataFrame) -> DataFrame:
    """Members per non-empty level and the number of non-empty levels."""
    counts = strata.groupBy("level").agg(F.count(F.lit(1)).alias("n_members"))
    return counts.withColumn("n_levels", F.count(F.lit(1)).over(Window.partitionBy()).cast("int"))


def sample_balanced(strata: DataFrame, target_size: int = 100, seed: int = 42) -> DataFrame:
    """An equal, seeded random quota from every non-empty level.

    quota = target_size // n_levels; each level gives min(quota, members)
    nodes ordered by a seeded hash of the node id. The per-level top-k is
    limited map-side, so no level is ever gathered in one task.
    """
    n_levels = strata.select(F.countDistinct("level")).first()[0]
    if not n_levels:
        return strata.select("node_id", "pic50", "ord", "level").limit(0)
    quota = target_size // n_levels
    draw = F.xxhash64(F.lit(seed), F.col("node_id"))
    pick = Window.partitionBy("level").orderBy(draw, F.col("node_id"))
    return (strata.withColumn("_pick", F.row_number().over(pick))
            .where(F.col("_pick") <= F.lit(quota))
            .select("node_id", "pic50", "ord", "level"))


def sample_top_potency(nodes: DataFrame, target_size: int = 100) -> DataFrame:
    """The target_size most potent nodes, ties by smallest ord."""
    return nodes.orderBy(F.col("pic50").desc(), F.col("ord").asc()).limit(target_size)


def potency_percentile(nodes: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """100 * (nodes with pic50 <= own) / n, exact, ties equal."""
    groups = list(group_cols or [])
    index = ranking.value_index(nodes, groups, "pic50")
    counts = index.counts.select(*index.group_cols, "pic50", "cum_le", "n")
    base = nodes if groups else nodes.withColumn("_all_rows", F.lit(0))
    out = base.join(counts, [*index.group_cols, "pic50"]).withColumn(
        "percentile", F.lit(100.0) * F.col("cum_le") / F.col("n"))
    return out.select(*groups, "node_id", "pic50", "percentile")


def colour_bin(percentile_col: str = "percentile"):
    """min(floor(percentile), 99) as an int column."""
    return F.least(F.floor(F.col(percentile_col)), F.lit(99)).cast("int")


def approx_quartile_cuts(nodes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per model: exact n and sketch-based quartiles (values present in the data).

    The quantile sketch has bounded memory per model and merges partial
    sketches, so a model of any size is summarised without sorting it.
    """
    agg = nodes.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pic50", QUARTILES, accuracy).alias("_q"))
    return agg.select("model_name", "n", *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)])


def approx_potency_percentile(nodes: DataFrame, cuts: int = 400, accuracy: int = 10000) -> DataFrame:
    """Percentile of each node from a per-model quantile sketch.

    With cuts c_i at i/cuts, the share of cuts <= v estimates the share of
    nodes <= v within 1/cuts plus the sketch's rank error. The estimate is a
    monotone function of pic50, so ties stay equal and order is kept; the
    greatest pic50 gets 100.
    """
    fracs = [i / cuts for i in range(1, cuts + 1)]
    sketch = nodes.groupBy("model_name").agg(
        F.percentile_approx("pic50", fracs, accuracy).alias("_cuts"))
    v = F.col("pic50")
    pct = F.lit(100.0) * F.size(F.filter("_cuts", lambda c: c <= v)) / F.lit(float(cuts))
    return (nodes.join(sketch, "model_name")
            .select("model_name", "node_id", "pic50", pct.alias("percentile")))


def structure_duplicates(molecules: DataFrame) -> DataFrame:
    """Structures registered under two or more ids, with the sorted id list.

    Structures are counted first so that only repeated ones build id lists.
    """
    counted = molecules.groupBy("canonical_smiles").agg(F.count(F.lit(1)).alias("n_ids"))
    repeated = molecules.join(counted.where(F.col("n_ids") >= 2), "canonical_smiles", "left_semi")
    grouped = repeated.groupBy("canonical_smiles").agg(
        F.sort_array(F.collect_list("molecule_id")).alias("ids"))
    return grouped.select("canonical_smiles", F.size("ids").cast("long").alias("n_ids"),
                          F.col("ids")[0].alias("first_id"), "ids")


# Reference SQL (DuckDB); {model_name} and {target_size} are parameters.
UPSERTED_NODES_SQL = """
SELECT smiles AS node_id, arg_max(pic50, (scored_at, score_id)) AS pic50, min(score_id) AS ord
FROM scored_compounds WHERE model_name = '{model_name}' AND pic50 IS NOT NULL
GROUP BY smiles
"""

DISTINCT_SCORES_SQL = """
SELECT smiles, pic50, min(score_id) AS first_score_id FROM scored_compounds
WHERE model_name = '{model_name}' GROUP BY smiles, pic50
"""

BEST_PER_MODEL_SQL = """
SELECT model_name, score_id, smiles, pic50 FROM scored_compounds WHERE pic50 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY pic50 DESC, score_id) = 1
"""

NODE_QUARTILES_SQL = f"""
SELECT count(*) AS n, quantile_cont(pic50, 0.25) AS q1, quantile_cont(pic50, 0.5) AS q2,
       quantile_cont(pic50, 0.75) AS q3
FROM ({UPSERTED_NODES_SQL})
"""

NODE_LEVELS_SQL = f"""
SELECT node_id, pic50, ord,
       CASE WHEN pic50 <= q1 THEN 0 WHEN pic50 <= q2 THEN 1 WHEN pic50 <= q3 THEN 2 ELSE 3 END AS level
FROM ({UPSERTED_NODES_SQL}) CROSS JOIN ({NODE_QUARTILES_SQL})
"""

LEVEL_COUNTS_SQL = f"""
SELECT level, count(*) AS n_members, (count(*) OVER ())::INTEGER AS n_levels
FROM ({NODE_LEVELS_SQL}) GROUP BY level
"""

TOP_POTENCY_NODES_SQL = f"""
SELECT node_id, pic50, ord FROM ({UPSERTED_NODES_SQL})
ORDER BY pic50 DESC, ord LIMIT {{target_size}}
"""

NODE_PERCENTILES_SQL = f"""
SELECT node_id, pic50, 100.0 * cume_dist() OVER (ORDER BY pic50) AS percentile
FROM ({UPSERTED_NODES_SQL})
"""

NODE_COLOUR_BINS_SQL = f"""
SELECT node_id, least(floor(percentile), 99)::INTEGER AS bin FROM ({NODE_PERCENTILES_SQL})
"""

DUPLICATED_STRUCTURES_SQL = """
SELECT canonical_smiles, count(*) AS n_ids, min(molecule_id) AS first_id,
       list_sort(list(molecule_id)) AS ids
FROM molecules GROUP BY canonical_smiles HAVING count(*) >= 2
"""
