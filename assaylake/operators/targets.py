"""Assay-target search and ranking by usable IC50 records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators import curation, ranking


def search_targets(targets: DataFrame, term: str) -> DataFrame:
    """Targets whose name contains ``term`` (Unicode lower case on both sides),
    numbered 0.. in target_id order."""
    hits = targets.where(F.lower(F.col("pref_name")).contains(term.lower()))
    numbered = ranking.numbered_in_order(hits, ["target_id"])
    return numbered.select((F.col("row_number") - 1).alias("search_idx"), "target_id",
                           "pref_name", "target_type", "organism")


def scout_targets(targets: DataFrame, activities: DataFrame, term: str, size: int = 20) -> DataFrame:
    """Rank matching targets by distinct IC50 activity count (0 kept), top ``size``.

    Ties go to the smaller search index; rank is 1-based. No match is an error.
    """
    hits = search_targets(targets, term)
    if hits.isEmpty():
        raise ValueError(f"no assay target matches {term!r}")
    counts = curation.count_by_target(activities)
    joined = (hits.join(counts, "target_id", "left")
              .withColumn("n_records", F.coalesce(F.col("n_records"), F.lit(0)).cast("long")))
    top = joined.orderBy(F.col("n_records").desc(), F.col("search_idx")).limit(size)
    rank = F.row_number().over(Window.orderBy(F.col("n_records").desc(), F.col("search_idx")))
    return top.select(rank.cast("int").alias("rank"), "search_idx", "target_id", "n_records",
                      "target_type", "organism")


# Reference SQL (DuckDB); {term} and {size} are parameters.
MATCHING_TARGETS_SQL = """
SELECT row_number() OVER (ORDER BY target_id) - 1 AS search_idx, target_id, pref_name, target_type, organism
FROM assay_targets WHERE contains(lower(pref_name), lower('{term}'))
"""

SCOUTED_TARGETS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n_records DESC, search_idx))::INTEGER AS rank,
       search_idx, target_id, n_records, target_type, organism
FROM (SELECT s.search_idx, s.target_id, coalesce(c.n_records, 0) AS n_records, s.target_type, s.organism
      FROM ({MATCHING_TARGETS_SQL}) s LEFT JOIN ({curation.IC50_COUNTS_SQL}) c USING (target_id))
ORDER BY n_records DESC, search_idx LIMIT {{size}}
"""


def target_potency_profile(activities: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target: labelled record counts by class and quartiles of finite curated pIC50.

    Quartiles are exact and computed per target without sorting a target in
    one task (a hot target may hold a large share of all records).
    """
    from assaylake.operators import nodes

    labelled = curation.label_activity(activities)
    counts = labelled.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        *[F.sum((F.col("bioactivity_class") == F.lit(c)).cast("long")).alias(f"n_{c}")
          for c in ("active", "inactive", "intermediate")])
    # Curated records come from the same labelled plan, so the current-delivery
    # shuffle runs once and is reused by both branches.
    curated = curation.curate_labelled(labelled)
    finite = curated.where(~F.isnan("pic50") & (F.abs("pic50") != F.lit(float("inf"))))
    cuts = nodes.quartile_cuts(finite.select("target_id", "pic50"), ["target_id"])
    organisms = targets.select("target_id", "organism")
    out = (counts.join(cuts.select("target_id", "q1", "q2", "q3"), "target_id", "left")
           .join(organisms, "target_id", "left"))
    return out.select("target_id", "organism", "n_labelled", "n_active", "n_inactive",
                      "n_intermediate", "q1", "q2", "q3")


TARGET_PROFILE_SQL = f"""
WITH l AS ({curation.LABELLED_ACTIVITIES_SQL}),
c AS (SELECT target_id, pic50 FROM ({curation.CURATED_POTENCY_SQL}) WHERE NOT isnan(pic50) AND NOT isinf(pic50)),
cnt AS (SELECT target_id, count(*) AS n_labelled,
               sum((bioactivity_class = 'active')::BIGINT) AS n_active,
               sum((bioactivity_class = 'inactive')::BIGINT) AS n_inactive,
               sum((bioactivity_class = 'intermediate')::BIGINT) AS n_intermediate
        FROM l GROUP BY target_id),
q AS (SELECT target_id, quantile_cont(pic50, 0.25) AS q1, quantile_cont(pic50, 0.5) AS q2,
             quantile_cont(pic50, 0.75) AS q3 FROM c GROUP BY target_id)
SELECT cnt.target_id, t.organism, n_labelled, n_active, n_inactive, n_intermediate, q1, q2, q3
FROM cnt LEFT JOIN q USING (target_id) LEFT JOIN assay_targets t USING (target_id)
"""
