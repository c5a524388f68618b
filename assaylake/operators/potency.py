"""Potency of molecules over repeated measurements, and jumps of it between near-identical molecules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators import curation as C


def consensus_potency(curated: DataFrame) -> DataFrame:
    """One potency per target and molecule: median, spread, and whether the classes contradict each other.

    Records without a finite pIC50 take no part.
    """
    finite = curated.where(F.abs("pic50") < F.lit(float("inf")))  # NaN counts as greater
    return finite.groupBy("target_id", "molecule_id").agg(
        F.count(F.lit(1)).alias("n"), F.median("pic50").alias("pic50"),
        (F.max("pic50") - F.min("pic50")).alias("spread"),
        (F.min("bioactivity_class") != F.max("bioactivity_class")).alias("conflict"))


def activity_cliffs(consensus: DataFrame, similar: DataFrame, gap: float = 2.0) -> DataFrame:
    """Similar molecules (``a``, ``b``, ``similarity``) whose potency at a target differs by ``gap`` or more.

    Only targets at which both molecules were measured count.
    """
    def of(side: str) -> DataFrame:
        return consensus.select("target_id", F.col("molecule_id").alias(side), F.col("pic50").alias(f"pic50_{side}"))

    return (similar.join(of("a"), "a").join(of("b"), ["target_id", "b"])
            .where(F.abs(F.col("pic50_a") - F.col("pic50_b")) >= gap)
            .select("target_id", "a", "b", "similarity", "pic50_a", "pic50_b"))


# Reference SQL (DuckDB).
CONSENSUS_POTENCY_SQL = f"""
SELECT target_id, molecule_id, count(*) AS n, median(pic50) AS pic50, max(pic50) - min(pic50) AS spread,
       count(DISTINCT bioactivity_class) > 1 AS conflict
FROM ({C.CURATED_POTENCY_SQL}) WHERE isfinite(pic50) GROUP BY ALL
"""


def activity_cliffs_sql(similar_sql: str) -> str:
    """Cliffs of two units or more among the pairs of ``similar_sql``."""
    return f"""
WITH potency AS ({CONSENSUS_POTENCY_SQL})
SELECT p.target_id, s.a, s.b, s.similarity, p.pic50 AS pic50_a, q.pic50 AS pic50_b
FROM ({similar_sql}) s JOIN potency p ON p.molecule_id = s.a
JOIN potency q ON q.molecule_id = s.b AND q.target_id = p.target_id
WHERE abs(p.pic50 - q.pic50) >= 2.0
"""
