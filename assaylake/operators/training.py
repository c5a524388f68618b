"""Training tables: curated records of one target joined with fingerprints,
feature vectors, contiguous folds and the seeded hold-out split.

Every match is by key (activity_id, molecule_id), never by row position.
Folds and splits need global row numbers; ``ranking.global_row_number``
computes them without ordering the whole table in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators import curation, ranking
from assaylake.operators import fingerprints as FP

TRAINING_COLUMNS = ["activity_id", "molecule_id", "on_bits", "mw", "logp", "num_h_donors",
                    "num_h_acceptors", "pic50"]


def target_records(activities: DataFrame, target_id: str) -> DataFrame:
    """Curated potency records of one target (current IC50 rows, no intermediates)."""
    cur = curation.curate_potency(curation.deliveries_of_target(activities, target_id))
    return (cur.where(F.col("target_id") == F.lit(target_id))
            .select("activity_id", "molecule_id", "canonical_smiles", "bioactivity_class", "pic50"))


def training_set(records: DataFrame, fingerprints: DataFrame, molecules: DataFrame,
                 kind: str = "PubChem") -> tuple[DataFrame, DataFrame]:
    """(training rows, records without a fingerprint of the kind).

    Records meet the latest fingerprint of their molecule (inner join) and
    the registry descriptors (left join, molecule ids are unique there).
    """
    own = records.select("molecule_id").distinct()
    latest = FP.latest_fingerprints(
        fingerprints.where(F.col("kind") == F.lit(kind)).join(own, "molecule_id", "left_semi")).select("molecule_id", "on_bits")
    desc = molecules.select("molecule_id", "mw", "logp", "num_h_donors", "num_h_acceptors")
    rec = records.select("activity_id", "molecule_id", "pic50")
    rows = rec.join(latest, "molecule_id").join(desc, "molecule_id", "left").select(*TRAINING_COLUMNS)
    without = rec.join(latest, "molecule_id", "left_anti").select("activity_id", "molecule_id")
    return rows, without


def kept_bits(variance_kept: DataFrame) -> list[int]:
    """The kept bits in stored order (at most the fingerprint width)."""
    return [r["bit"] for r in variance_kept.orderBy("pos").select("bit").collect()]


def assemble_features(training: DataFrame, bits: list[int], label_col: str = "pic50") -> DataFrame:
    """activity_id, features (0/1 per kept bit, in order) and the label."""
    if label_col not in training.columns:
        raise ValueError(f"label column {label_col!r} is absent")
    return training.select("activity_id", FP.align_features("on_bits", bits).alias("features"),
                           F.col(label_col).cast("double").alias("label"))


def contiguous_folds(training: DataFrame, k: int = 5) -> DataFrame:
    """k unshuffled folds in activity_id order; the first n mod k are one larger."""
    numbered = ranking.global_row_number(training.select("activity_id"), [], "activity_id")
    return numbered.select("activity_id", ranking.contiguous_fold(
        F.col("row_number"), F.col("row_number_of"), k).alias("fold"))


def holdout_split(training: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ceil(test_size * n) rows are test, chosen by a seeded hash order."""
    n = training.count()
    n_test = math.ceil(test_size * n)
    keyed = training.select("activity_id", F.xxhash64(F.lit(seed), F.col("activity_id")).alias("_draw"))
    numbered = ranking.global_row_number(keyed, [], "_draw", ["activity_id"])
    return numbered.select("activity_id", F.when(F.col("row_number") <= F.lit(n_test), F.lit("test"))
                           .otherwise(F.lit("train")).alias("split"))


# Reference SQL (DuckDB); {target_id}, {kind} are parameters.
TRAINING_ROWS_SQL = f"""
WITH rec AS ({curation.TARGET_CURATED_POTENCY_SQL}),
fp AS (SELECT molecule_id, on_bits FROM ({FP.LATEST_FINGERPRINTS_SQL}) WHERE kind = '{{kind}}')
SELECT r.activity_id, r.molecule_id, fp.on_bits, m.mw, m.logp, m.num_h_donors, m.num_h_acceptors, r.pic50
FROM rec r JOIN fp USING (molecule_id) LEFT JOIN molecules m USING (molecule_id)
"""

BIT_VARIANCE_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}), n AS (SELECT count(*)::DOUBLE AS n FROM t),
on_counts AS (SELECT b AS bit, count(*) AS c FROM (SELECT unnest(on_bits) AS b FROM t) GROUP BY b),
bits AS (SELECT range::INTEGER AS bit FROM range(CASE WHEN '{{kind}}' = 'MACCS' THEN 166 ELSE 881 END))
SELECT CASE WHEN '{{kind}}' = 'MACCS' THEN 'MACCSFP' ELSE 'PubchemFP' END || bits.bit AS feature,
       bits.bit, (coalesce(c, 0) / n.n) * (1.0 - coalesce(c, 0) / n.n) AS variance
FROM bits LEFT JOIN on_counts USING (bit) CROSS JOIN n
"""

KEPT_BITS_SQL = f"""
SELECT (row_number() OVER (ORDER BY bit) - 1)::INTEGER AS pos, feature, bit, variance
FROM ({BIT_VARIANCE_SQL}) WHERE variance > 0.8 * (1 - 0.8)
"""

TRAINING_VECTORS_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}), k AS ({KEPT_BITS_SQL})
SELECT t.activity_id,
       list(CASE WHEN list_contains(t.on_bits, k.bit) THEN 1 ELSE 0 END ORDER BY k.pos)::INTEGER[] AS features,
       any_value(t.pic50) AS label
FROM t CROSS JOIN k GROUP BY t.activity_id
"""

CONTIGUOUS_FOLDS_SQL = f"""
WITH t AS (SELECT activity_id, row_number() OVER (ORDER BY activity_id) - 1 AS i, count(*) OVER () AS n
           FROM ({TRAINING_ROWS_SQL})),
p AS (SELECT *, n // 5 AS q, n % 5 AS r FROM t)
SELECT activity_id,
       (CASE WHEN i < r * (q + 1) THEN i // (q + 1) ELSE r + (i - r * (q + 1)) // greatest(q, 1) END)::INTEGER AS fold
FROM p
"""
