"""Exact ranks, cumulative counts and row numbers that scale past one task.

A window without a partition key (or with a hot one) sorts a whole group in
one task. These helpers avoid that: approximate quantile cuts split each
group's value range into buckets, a small table of per-bucket counts gives
each bucket its offset, and the exact local rank is a window over
(group, bucket) only. Results are exact; only the bucket sizes are
approximate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.sinks.tables import materialise

DEFAULT_BUCKETS = 256
_ALL = "_all_rows"


def _cut_fractions(buckets: int) -> list[float]:
    return [i / buckets for i in range(1, buckets)]


def _with_group(df: DataFrame, group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _bucketed(df: DataFrame, group_cols: list[str], value_col: str, buckets: int) -> DataFrame:
    """Attach a bucket number that is a function of (group, value)."""
    cuts = (df.groupBy(*group_cols)
            .agg(F.percentile_approx(value_col, _cut_fractions(buckets), 1000).alias("_cuts")))
    return (df.join(cuts, group_cols)
            .withColumn("_bucket", _cuts_below(F.col(value_col), buckets))
            .drop("_cuts"))


def _cuts_below(value: Column, buckets: int) -> Column:
    """How many of the ascending ``_cuts`` are less than the value, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range((buckets - 1).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get("_cuts", found + step - 1) < value, found + step).otherwise(found))


def _offsets(bucket_sizes: DataFrame, group_cols: list[str]) -> DataFrame:
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    return (bucket_sizes
            .withColumn("_offset", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)))
            .withColumn("_n", F.sum("_bucket_n").over(whole)))


@dataclass
class ValueIndex:
    """Per (group, distinct value): cnt, cum_le (values <= it), cum_lt, n."""

    counts: DataFrame
    buckets: DataFrame
    group_cols: list[str]
    value_col: str
    synthetic_group: bool


def value_index(df: DataFrame, group_cols: list[str], value_col: str,
                buckets: int = DEFAULT_BUCKETS) -> ValueIndex:
    """Cumulative counts of a value column within each group, exact.

    Values are counted per distinct value first (map-side combined), so a
    value repeated in a third of all rows is still one row here. The counts and
    buckets are written once, since every look-up reads them several times.
    """
    base, groups = _with_group(df.where(F.col(value_col).isNotNull()), group_cols)
    counts = materialise(base.groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("cnt")), "value-counts")
    bucketed = materialise(_bucketed(counts, groups, value_col, buckets), "value-buckets")
    sizes = bucketed.groupBy(*groups, "_bucket").agg(F.sum("cnt").alias("_bucket_n"))
    offs = materialise(_offsets(sizes, groups), "bucket-offsets")
    local = Window.partitionBy(*groups, "_bucket").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = (bucketed.withColumn("_local", F.sum("cnt").over(local))
              .join(offs.select(*groups, "_bucket", "_offset", "_n"), [*groups, "_bucket"])
              .select(*groups, "_bucket", value_col, "cnt",
                      (F.col("_offset") + F.col("_local")).alias("cum_le"),
                      F.col("_n").alias("n")))
    ranked = ranked.withColumn("cum_lt", F.col("cum_le") - F.col("cnt"))
    return ValueIndex(ranked, offs, groups, value_col, not group_cols)


def values_at_ranks(index: ValueIndex, ranks: DataFrame, rank_col: str = "r") -> DataFrame:
    """The value at 0-based ascending rank ``rank_col`` for each ranks row.

    ``ranks`` holds the group columns (none for an ungrouped index) and the
    rank; the output adds ``value``. The bucket of each rank is found in the
    small offsets table first, so the final join is keyed by (group, bucket).
    """
    groups = index.group_cols
    if index.synthetic_group:
        ranks = ranks.withColumn(_ALL, F.lit(0))
    r = F.col(rank_col)
    located = ranks.join(index.buckets, groups).where(
        (F.col("_offset") <= r) & (r < F.col("_offset") + F.col("_bucket_n")))
    located = located.select(*[c for c in ranks.columns], "_bucket")
    hit = located.join(index.counts, [*groups, "_bucket"]).where(
        (F.col("cum_lt") <= r) & (r < F.col("cum_le")))
    out = hit.select(*[c for c in ranks.columns], F.col(index.value_col).alias("value"))
    return out.drop(_ALL) if index.synthetic_group else out


def interpolated_quantiles(index: ValueIndex, probs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles per group: one column q{i} per prob.

    position h = (n-1)*p; cut = v[floor h] + (h - floor h) * (v[floor h + 1] - v[floor h]).
    """
    groups = index.group_cols
    sizes = index.buckets.select(*groups, "_n").distinct()

    def at(i: int, p: float, above: int) -> Column:
        h = (F.col("_n") - 1) * F.lit(float(p))
        rank = F.least(F.floor(h).cast("long") + above, F.col("_n") - 1)
        return F.struct(F.lit(i).alias("qi"), h.alias("h"), rank.alias("r"))

    ends = F.array_distinct(F.array(*[at(i, p, above) for i, p in enumerate(probs) for above in (0, 1)]))
    wanted = sizes.select(*groups, F.explode(ends).alias("end")).select(*groups, "end.*")
    got = values_at_ranks(ValueIndex(index.counts, index.buckets, groups, index.value_col, False),
                          wanted)
    per_q = got.groupBy(*groups, "qi", "h").agg(
        F.min_by("value", "r").alias("v_lo"), F.max_by("value", "r").alias("v_hi"))
    frac = F.col("h") - F.floor("h")
    per_q = per_q.withColumn("q", F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo")))
    wide = per_q.groupBy(*groups).pivot("qi", list(range(len(probs)))).agg(F.first("q"))
    for i in range(len(probs)):
        wide = wide.withColumnRenamed(str(i), f"q{i + 1}")
    n = sizes.withColumnRenamed("_n", "n")
    out = n.join(wide, groups, "left")
    return out.drop(_ALL) if index.synthetic_group else out


def global_row_number(df: DataFrame, group_cols: list[str], order_col: str,
                      tie_cols: list[str] | None = None, name: str = "row_number",
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """1-based row number within each group by (order_col, *tie_cols), exact.

    ``order_col`` must be numeric and non-null; it decides the bucket, so
    rows tied on it stay in one bucket and ``tie_cols`` order them there.
    """
    base, groups = _with_group(df, group_cols)
    bucketed = _bucketed(base, groups, order_col, buckets)
    sizes = bucketed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_n"))
    offs = _offsets(sizes, groups).select(*groups, "_bucket", "_offset", F.col("_n").alias("_group_n"))
    order = [F.col(order_col)] + [F.col(c) for c in (tie_cols or [])]
    local = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    out = (bucketed.withColumn("_local", F.row_number().over(local))
           .join(offs, [*groups, "_bucket"])
           .withColumn(name, F.col("_offset") + F.col("_local"))
           .drop("_bucket", "_offset", "_local"))
    out = out.withColumnRenamed("_group_n", f"{name}_of")
    return out.drop(_ALL) if not group_cols else out


def numbered_in_order(df: DataFrame, order_cols: list[str], name: str = "row_number") -> DataFrame:
    """1-based row number of the whole table in the order of any columns, text included.

    Ranges of the order are dealt to tasks by sampled bounds, so ids that begin
    alike are spread as well. Each task numbers its range; the sizes of the
    ranges before it give what is to be added.
    """
    ranged = materialise(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
                         .withColumn("_place", F.monotonically_increasing_id()), "ordered-ranges")
    of_range = F.shiftright("_place", 33)  # the id holds the task above and the row in it below 33 bits
    sizes = ranged.groupBy(of_range.alias("_range")).agg(F.count("*").alias("_size"))
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_offset"))
    own = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (ranged.withColumn("_range", of_range).join(offsets, "_range")
            .withColumn(name, F.col("_offset") + own + 1).drop("_place", "_range", "_offset"))


def contiguous_fold(row_number: Column, n: Column, k: int) -> Column:
    """0-based fold of a 1-based row in n rows cut into k contiguous folds.

    The first n mod k folds hold floor(n/k)+1 rows, the others floor(n/k).
    """
    i = row_number - 1
    q = F.floor(n / F.lit(k)).cast("long")
    rem = n - q * F.lit(k)
    big = rem * (q + 1)
    return F.when(i < big, F.floor(i / (q + 1))).otherwise(
        rem + F.floor((i - big) / F.greatest(q, F.lit(1)))).cast("int")
