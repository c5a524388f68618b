"""Activity curation: current deliveries, value parsing, classes and pIC50.

All steps are narrow projections and filters except ``current_activities``,
which is one aggregation keyed by ``activity_id``. Activity ids are close to
unique, so that shuffle has no hot key, and the aggregation combines repeats
map-side before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions import values as V

ACTIVITY_COLUMNS = [
    "activity_id", "target_id", "molecule_id", "canonical_smiles", "standard_type",
    "standard_relation", "standard_value", "standard_units", "assay_id",
    "recorded_at", "loaded_at",
]
REQUIRED_FOR_CURATION = ["activity_id", "target_id", "molecule_id", "canonical_smiles",
                         "standard_type", "standard_value", "loaded_at"]


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail listing every required column that is absent; else keep the frame."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")
    return df


def deliveries_of_target(activities: DataFrame, target_id: str) -> DataFrame:
    """All deliveries of the activities that were ever reported for a target.

    The target filter reaches the scan. Deliveries that moved an activity to
    another target come along, so the current one is still found among them,
    but only with their ``activity_id`` and ``loaded_at``; their ``target_id``
    and the rest are null.
    """
    own = F.col("target_id").eqNullSafe(F.lit(target_id))
    here = activities.where(own)
    moved = activities.where(~own).select("activity_id", "loaded_at").join(
        here.select("activity_id").distinct(), "activity_id", "left_semi")
    return here.unionByName(moved, allowMissingColumns=True)


def current_activities(activities: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per activity_id: the delivery with the greatest loaded_at.

    Rows equal in activity_id and loaded_at are copies, so the maximum of the
    struct (loaded_at first) picks the current delivery and collapses
    repeats. ``columns`` limits what is shuffled to what the caller needs.
    """
    cols = list(columns or activities.columns)
    rest = [c for c in cols if c not in ("activity_id", "loaded_at")]
    latest = (activities
              .groupBy("activity_id")
              .agg(F.max(F.struct("loaded_at", *rest)).alias("cur")))
    out = latest.select("activity_id", *[F.col(f"cur.{c}").alias(c) for c in ["loaded_at", *rest]])
    return out.select(*_ordered(["activity_id", *cols]))


def _ordered(cols: list[str]) -> list[str]:
    known = [c for c in ACTIVITY_COLUMNS if c in cols]
    return known + [c for c in dict.fromkeys(cols) if c not in known]


def scan_activities(activities: DataFrame, target_id: str, standard_type: str = "IC50") -> DataFrame:
    """Raw rows of one target and measurement type, repeats included."""
    return activities.where((F.col("target_id") == F.lit(target_id))
                            & V.is_ic50(F.col("standard_type"), standard_type))


def count_by_target(activities: DataFrame, standard_type: str = "IC50") -> DataFrame:
    """Distinct activity ids per target for one measurement type.

    Planned as a two-level distinct aggregation: (target, activity) pairs are
    de-duplicated first, spreading a hot target over many tasks, before the
    per-target count, whose shuffle carries one partial count per task.
    """
    return (activities
            .where(V.is_ic50(F.col("standard_type"), standard_type))
            .select("target_id", "activity_id")
            .groupBy("target_id")
            .agg(F.countDistinct("activity_id").alias("n_records")))


def parse_standard_value(current: DataFrame) -> DataFrame:
    """activity_id, value (double or null) and the parse status."""
    return current.select(
        "activity_id",
        V.parsed_value(F.col("standard_value")).alias("value"),
        V.value_status(F.col("standard_value")).alias("status"))


def current_ic50(activities: DataFrame, extra: list[str] | None = None,
                 standard_type: str = "IC50") -> DataFrame:
    """Current IC50 activities with their parsed value (null when unparseable)."""
    cols = ["activity_id", "target_id", "molecule_id", "canonical_smiles",
            "standard_type", "standard_value", "loaded_at", *(extra or [])]
    cur = current_activities(activities, cols)
    # As an exploded array the value is parsed once; a plain column would be parsed anew by every condition on it.
    return (cur.where(V.is_ic50(F.col("standard_type"), standard_type))
            .select("*", F.explode(F.array(V.parsed_value(F.col("standard_value")))).alias("value")))


def label_activity(activities: DataFrame, active_at_most: float = V.ACTIVE_AT_MOST,
                   inactive_at_least: float = V.INACTIVE_AT_LEAST) -> DataFrame:
    """Current IC50 records with a number and their activity class."""
    return (current_ic50(activities)
            .where(F.col("value").isNotNull())
            .select("activity_id", "target_id", "molecule_id", "value",
                    V.activity_class(F.col("value"), active_at_most, inactive_at_least)
                    .alias("bioactivity_class")))


def potency_from_value(activities: DataFrame, cap: float = V.VALUE_CAP) -> DataFrame:
    """Capped value and pIC50 of every current activity whose value parses (any type)."""
    cur = current_activities(activities, ["activity_id", "standard_value", "loaded_at"])
    parsed = cur.select("activity_id", V.parsed_value(F.col("standard_value")).alias("value"))
    capped = parsed.where(F.col("value").isNotNull()).select(
        "activity_id", V.capped_value(F.col("value"), cap).alias("capped"))
    return capped.select("activity_id", "capped", V.pic50(F.col("capped")).alias("pic50"))


def curate_labelled(labelled: DataFrame, cap: float = V.VALUE_CAP) -> DataFrame:
    """Cap, convert and drop intermediates from labelled records (narrow)."""
    return (labelled
            .where(F.col("bioactivity_class") != F.lit("intermediate"))
            .withColumn("pic50", V.pic50(V.capped_value(F.col("value"), cap))))


def curate_potency(activities: DataFrame, cap: float = V.VALUE_CAP,
                   active_at_most: float = V.ACTIVE_AT_MOST,
                   inactive_at_least: float = V.INACTIVE_AT_LEAST) -> DataFrame:
    """Curated potency records of all targets in one plan.

    current deliveries -> IC50 -> parseable value -> class -> cap -> pIC50 ->
    intermediates dropped. One shuffle (the current-delivery aggregation).
    """
    require_columns(activities, REQUIRED_FOR_CURATION)
    cur = current_ic50(activities).where(F.col("value").isNotNull())
    labelled = cur.withColumn("bioactivity_class",
                              V.activity_class(F.col("value"), active_at_most, inactive_at_least))
    return curate_labelled(labelled, cap).select(
        "activity_id", "target_id", "molecule_id", "canonical_smiles",
        "bioactivity_class", "pic50")


def attach_descriptors(curated: DataFrame, molecules: DataFrame) -> DataFrame:
    """Descriptors beside each curated record, matched by molecule_id.

    Molecule ids are unique in the registry, so the left join keeps every
    record exactly once; unregistered molecules get null descriptors.
    """
    desc = molecules.select("molecule_id", "mw", "logp", "num_h_donors", "num_h_acceptors")
    return (curated.select("activity_id", "molecule_id", "pic50")
            .join(desc, "molecule_id", "left")
            .select("activity_id", "molecule_id", "mw", "logp", "num_h_donors",
                    "num_h_acceptors", "pic50"))


# Reference SQL (DuckDB) for the queries above; {target_id} is a parameter.
CURRENT_ACTIVITIES_SQL = """
SELECT * FROM activities
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY loaded_at DESC) = 1
"""

_TRIM = r"regexp_replace({x}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _trim_sql(x: str) -> str:
    return _TRIM.format(x=x)


PARSED_VALUE_SQL = f"""
WITH cur AS ({CURRENT_ACTIVITIES_SQL})
SELECT activity_id,
       CASE WHEN regexp_full_match({_trim_sql('standard_value')}, {_NUM})
            THEN TRY_CAST({_trim_sql('standard_value')} AS DOUBLE) END AS value,
       CASE WHEN standard_value IS NULL THEN 'null'
            WHEN regexp_full_match({_trim_sql('standard_value')}, {_NUM}) THEN 'ok'
            ELSE 'unparseable' END AS status
FROM cur
"""

_CURRENT_IC50_SQL = f"""
SELECT c.*, p.value FROM ({CURRENT_ACTIVITIES_SQL}) c
JOIN ({PARSED_VALUE_SQL}) p USING (activity_id)
WHERE lower({_trim_sql('c.standard_type')}) = 'ic50' AND p.value IS NOT NULL
"""

LABELLED_ACTIVITIES_SQL = f"""
SELECT activity_id, target_id, molecule_id, value,
       CASE WHEN value >= 10000.0 THEN 'inactive' WHEN value <= 1000.0 THEN 'active'
            ELSE 'intermediate' END AS bioactivity_class
FROM ({_CURRENT_IC50_SQL})
"""

_PIC50_SQL = """CASE WHEN least(value, 100000000.0) = 0 THEN 'Infinity'::DOUBLE
            WHEN least(value, 100000000.0) < 0 THEN 'NaN'::DOUBLE
            ELSE -log10(least(value, 100000000.0) * 1e-9) END"""

CAPPED_POTENCY_SQL = f"""
SELECT activity_id, least(value, 100000000.0) AS capped, {_PIC50_SQL} AS pic50
FROM ({PARSED_VALUE_SQL}) WHERE value IS NOT NULL
"""

CURATED_POTENCY_SQL = f"""
SELECT activity_id, target_id, molecule_id, canonical_smiles,
       CASE WHEN value >= 10000.0 THEN 'inactive' ELSE 'active' END AS bioactivity_class,
       {_PIC50_SQL} AS pic50
FROM ({_CURRENT_IC50_SQL})
WHERE value >= 10000.0 OR value <= 1000.0
"""

TARGET_CURATED_POTENCY_SQL = f"""
SELECT activity_id, molecule_id, canonical_smiles, bioactivity_class, pic50
FROM ({CURATED_POTENCY_SQL}) WHERE target_id = '{{target_id}}'
"""

RAW_TARGET_IC50_SQL = """
SELECT * FROM activities
WHERE target_id = '{target_id}' AND lower(""" + _trim_sql("standard_type") + """) = 'ic50'
"""

IC50_COUNTS_SQL = """
SELECT target_id, count(DISTINCT activity_id) AS n_records FROM activities
WHERE lower(""" + _trim_sql("standard_type") + """) = 'ic50' GROUP BY target_id
"""

POTENCY_WITH_DESCRIPTORS_SQL = f"""
SELECT c.activity_id, c.molecule_id, m.mw, m.logp, m.num_h_donors, m.num_h_acceptors, c.pic50
FROM ({CURATED_POTENCY_SQL}) c LEFT JOIN molecules m USING (molecule_id)
"""
