"""Fingerprint runs: current fingerprint per molecule, reconciliation, feature layout.

Fingerprints are stored as sorted on-bit lists, never as one column per bit.
A model's feature list is model metadata of at most a few thousand names; it
is read once on the driver, like the model itself, and applied to every row
as a literal array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.sinks.tables import materialise

# Fingerprint kinds: feature-name prefix and bit width.
# "Shingle" is the structure-derived kind: hashed 3-character shingles.
KIND_PREFIX = {"PubChem": "PubchemFP", "MACCS": "MACCSFP", "Shingle": "ShingleHash"}
KIND_WIDTH = {"PubChem": 881, "MACCS": 166, "Shingle": 1024}
FEATURE_NAME = r"^(PubchemFP|MACCSFP)([0-9]+)$"


def latest_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """One row per (molecule, kind): the run with the greatest computed_at."""
    latest = fingerprints.groupBy("molecule_id", "kind").agg(
        F.max(F.struct("computed_at", "n_bits", "on_bits")).alias("r"))
    return latest.select("molecule_id", "kind", "r.n_bits", "r.on_bits", "r.computed_at")


def reconcile_fingerprints(molecules: DataFrame, fingerprints: DataFrame, kind: str = "PubChem",
                           fail_on_mismatch: bool = False) -> DataFrame:
    """Registered molecules without a fingerprint of the kind, and fingerprints of
    unregistered molecules, one row per molecule_id with its status."""
    registered = molecules.select("molecule_id").distinct()
    printed = fingerprints.where(F.col("kind") == F.lit(kind)).select("molecule_id").distinct()
    missing = registered.join(printed, "molecule_id", "left_anti").withColumn(
        "status", F.lit("missing_fingerprint"))
    unregistered = printed.join(registered, "molecule_id", "left_anti").withColumn(
        "status", F.lit("unregistered"))
    report = missing.unionByName(unregistered)
    if fail_on_mismatch and not report.isEmpty():
        raise ValueError(f"fingerprints of kind {kind} do not match the registry")
    return report


def feature_name(kind: str, bit: int) -> str:
    return f"{KIND_PREFIX[kind]}{bit}"


def feature_name_col(kind: str, bit_col: str = "bit"):
    return F.concat(F.lit(KIND_PREFIX[kind]), F.col(bit_col).cast("string"))


def model_feature_bits(model_features: DataFrame, model_name: str) -> tuple[str, list[tuple[str, int | None]]]:
    """The model's kind and its ordered (feature, bit or None) list.

    A bit is None when the feature names another kind or lies beyond the
    kind's width, i.e. when the kind cannot supply it.
    """
    rows = (model_features.where(F.col("model_name") == F.lit(model_name))
            .select("kind", "pos", "feature").orderBy("pos").collect())
    if not rows:
        raise ValueError(f"model {model_name!r} has no stored feature list")
    kind = rows[0]["kind"]
    prefix, width = KIND_PREFIX.get(kind), KIND_WIDTH.get(kind)
    out = []
    for r in rows:
        name = r["feature"]
        bit = None
        if prefix and name.startswith(prefix) and name[len(prefix):].isdigit():
            b = int(name[len(prefix):])
            if b < width:
                bit = b
        out.append((name, bit))
    return kind, out


def align_features(on_bits_col: str, bits: list[int | None]):
    """features[j] = 1 when bit j is on, else 0 (None bits are always 0)."""
    # One array literal, written as SQL text: building it element by element
    # costs a call per feature on the driver.
    values = ", ".join(str(-1 if b is None else int(b)) for b in bits)
    wanted = F.expr(f"array({values})") if bits else F.array().cast("array<int>")
    on = F.col(on_bits_col)
    return F.transform(wanted, lambda b: F.when((b >= 0) & F.array_contains(on, b), 1).otherwise(0))


def strict_feature_align(latest: DataFrame, model_features: DataFrame, model_name: str) -> DataFrame:
    """Model feature vectors in stored order; fails listing features the kind cannot supply."""
    kind, feats = model_feature_bits(model_features, model_name)
    absent = [name for name, bit in feats if bit is None]
    if absent:
        raise ValueError(f"features absent from kind {kind}: {', '.join(absent)}")
    return _aligned(latest, kind, [b for _, b in feats])


def fill_feature_align(latest: DataFrame, model_features: DataFrame, model_name: str) -> DataFrame:
    """As strict_feature_align, with features the kind cannot supply set to 0."""
    kind, feats = model_feature_bits(model_features, model_name)
    return _aligned(latest, kind, [b for _, b in feats])


def _aligned(latest: DataFrame, kind: str, bits: list[int | None]) -> DataFrame:
    rows = latest.where(F.col("kind") == F.lit(kind))
    return rows.select("molecule_id", align_features("on_bits", bits).alias("features"))


def feature_variance(training: DataFrame, kind: str) -> DataFrame:
    """Population variance p(1-p) of every bit of the kind over the training rows."""
    width = KIND_WIDTH[kind]
    spark = training.sparkSession
    # Every row also has the bit -1, so one pass over the training rows tells their number too.
    with_row = F.concat(F.coalesce("on_bits", F.array().cast("array<int>")), F.array(F.lit(-1)))
    on = materialise(training.select(F.explode(with_row).alias("bit"))
                     .groupBy("bit").agg(F.count(F.lit(1)).alias("on")), "bit-counts")
    rows = on.where("bit = -1").first()
    if rows is None:
        raise ValueError("the training table is empty")
    n = rows["on"]
    bits = spark.range(width).select(F.col("id").cast("int").alias("bit"))
    p = F.coalesce(F.col("on"), F.lit(0)) / F.lit(float(n))
    return (bits.join(on, "bit", "left")
            .select(feature_name_col(kind).alias("feature"), "bit", (p * (F.lit(1.0) - p)).alias("variance")))


VARIANCE_THRESHOLD = 0.8 * (1 - 0.8)


def variance_filter(variances: DataFrame, threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """Bits with variance strictly above threshold, numbered in ascending bit order.

    The kept list is at most the fingerprint width, so numbering it is a
    small window.
    """
    kept = variances.where(F.col("variance") > F.lit(threshold))
    pos = (F.row_number().over(Window.orderBy("bit")) - 1).cast("int")
    return kept.select(pos.alias("pos"), "feature", "bit", "variance")


# Reference SQL (DuckDB); {kind}, {model_name} are parameters.
LATEST_FINGERPRINTS_SQL = """
SELECT molecule_id, kind, n_bits, on_bits, computed_at FROM fingerprints
QUALIFY row_number() OVER (PARTITION BY molecule_id, kind ORDER BY computed_at DESC) = 1
"""

FINGERPRINT_RECONCILIATION_SQL = """
SELECT DISTINCT molecule_id, 'missing_fingerprint' AS status FROM molecules
WHERE molecule_id NOT IN (SELECT molecule_id FROM fingerprints WHERE kind = '{kind}')
UNION ALL
SELECT DISTINCT molecule_id, 'unregistered' FROM fingerprints
WHERE kind = '{kind}' AND molecule_id NOT IN (SELECT molecule_id FROM molecules)
"""

ALIGNED_FEATURES_SQL = f"""
WITH f AS (SELECT pos, kind,
                  CASE WHEN regexp_full_match(feature, '{FEATURE_NAME}')
                            AND ((kind = 'PubChem' AND feature LIKE 'PubchemFP%'
                                  AND TRY_CAST(substr(feature, 10) AS INTEGER) < 881)
                              OR (kind = 'MACCS' AND feature LIKE 'MACCSFP%'
                                  AND TRY_CAST(substr(feature, 8) AS INTEGER) < 166))
                       THEN TRY_CAST(regexp_extract(feature, '([0-9]+)$', 1) AS INTEGER) END AS bit
           FROM model_features WHERE model_name = '{{model_name}}'),
l AS ({LATEST_FINGERPRINTS_SQL})
SELECT l.molecule_id,
       list(CASE WHEN f.bit IS NOT NULL AND list_contains(l.on_bits, f.bit) THEN 1 ELSE 0 END
            ORDER BY f.pos)::INTEGER[] AS features
FROM l JOIN f ON l.kind = f.kind
GROUP BY l.molecule_id
"""
