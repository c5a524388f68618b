"""Mixing document sources to target weights by capped water-filling.

Every source is to supply words in proportion to its weight, but no source
may be repeated more than ``max_epochs`` times. Sources whose share exceeds
that cap are clamped to it and the excess is shared among the others by
weight, until none is above its cap. Whole repetitions of a source take every
document; the remaining fraction takes documents in a seeded random order
until the target is met, the last one in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.llm.tables import WORD, count_words, materialise, read_table

#: Bits of the seeded hash that name a slice of a source. A source is summed
#: slice by slice, and only the slice that reaches the target is ordered.
SLICE_BITS = 12


def fill_targets(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Target words of each source.

    ``sources`` has one row per source with ``source_size`` (words) and
    ``weight`` (above 0); ``budget`` is the number of words to share out.
    Sources reach their cap in the order of cap / weight, so one pass over the
    sources in that order gives the level at which the rest is shared: it is
    the fixed point of clamping and sharing the excess again and again. When
    all caps together are below the budget, every source gets its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    ranked = sources.withColumn("_cap", cap).withColumn("_ratio", F.col("_cap") / F.col("weight"))
    ahead = Window.orderBy("_ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    zero = F.lit(0.0)
    ranked = (
        ranked
        .withColumn("_left", budget - F.coalesce(F.sum("_cap").over(ahead), zero))
        .withColumn("_weights", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(ahead), zero))
        .withColumn("_level", F.col("_left") / F.col("_weights"))
        .withColumn("_open", F.col("_ratio") > F.col("_level"))
        .withColumn("_level", F.min_by(F.when(F.col("_open"), F.col("_level")),
                                       F.when(F.col("_open"), F.col("_ratio"))).over(everyone))
    )
    share = F.col("_level") * F.col("weight")
    return ranked.select(
        *sources.columns,
        F.when(F.col("_level").isNull() | (share > F.col("_cap")), F.col("_cap")).otherwise(share).alias("target"),
    )


def plan_mix(docs: DataFrame, weigh, budget_share: float, max_epochs: float, seed: int) -> DataFrame:
    """One row per source: size, target, whole repetitions, and where the seeded order is cut."""
    sized = materialise(
        docs.select("source", _order("doc_id", seed).alias("place"), count_words(F.col("text")).alias("size")),
        "mix-sizes",
    ).withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    slices = materialise(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "mix-slices")
    sources = weigh(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")))
    total = F.sum("source_size").over(Window.partitionBy())
    sources = sources.withColumn("_budget", total * F.lit(float(budget_share)))
    targets = fill_targets(sources, F.col("_budget"), max_epochs).drop("_budget")
    size = F.col("source_size")
    epochs = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("long")
    targets = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.round(F.col("target") - epochs * size).cast("long"))
    filled = (size > 0) & (F.col("rest") == size)  # the fraction rounds up to the whole source
    targets = targets.withColumns({"epochs": F.col("epochs") + filled.cast("long"),
                                   "rest": F.when(filled, 0).otherwise(F.col("rest"))})
    targets = materialise(targets, "mix-targets")

    def at_cut(parts: DataFrame, key: str, amount: str, rest: str) -> DataFrame:
        """The part of each source in which the running sum reaches ``rest``."""
        before = Window.partitionBy("source").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        return (parts.withColumn("_before", F.coalesce(F.sum(amount).over(before), F.lit(0)))
                .where((F.col("_before") <= F.col(rest)) & (F.col(rest) < F.col("_before") + F.col(amount))))

    cut_slices = at_cut(_with_source(slices, targets.select("source", "rest")), "slice", "slice_size", "rest")
    cut_slices = materialise(cut_slices.select(
        F.col("source"), F.col("slice").alias("_slice"), (F.col("rest") - F.col("_before")).alias("_rest")), "mix-cuts")
    within = _with_source(sized, cut_slices).where(F.col("slice") == F.col("_slice"))
    places = within.groupBy("source", "place").agg(F.sum("size").alias("place_size"), F.first("_rest").alias("_rest"))
    cuts = at_cut(places, "place", "place_size", "_rest").select(
        "source", F.col("place").alias("cut"),
        ((F.col("_rest") - F.col("_before")) / F.col("place_size")).alias("cut_share"))
    return materialise(_with_source(targets, cuts, "left"), "mix-plan")


def mix_sources(docs: DataFrame, weigh, budget_share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Add to every document how many of its words the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weigh`` takes the table
    of sources (``source``, ``source_size``) and adds a positive ``weight``.
    The mix holds ``budget_share`` times all words. New columns: ``size``,
    ``source_size``, ``target`` (words wanted from the source) and ``taken``
    (words taken, repetitions counted). The same input and seed give the same
    mix in any run.

    Null and empty texts have size 0 and take 0. Null is a source of its own.
    Repeated rows fall on the same place of the order and are treated alike.
    An empty table gives an empty result. Columns of ``docs`` that carry one
    of the new names are replaced.
    """
    new = ("size", "source_size", "target", "taken")
    plan = plan_mix(docs, weigh, budget_share, max_epochs, seed)
    plan = plan.select(F.col("source").alias("_source"), F.struct(
        "source_size", "target", "epochs", "cut", "cut_share").alias("_plan"))
    size, place = F.col("_size"), _order("doc_id", seed)
    extra = (F.when(F.col("_plan.cut").isNull() | (place > F.col("_plan.cut")), F.lit(0))
             .when(place < F.col("_plan.cut"), size)
             .otherwise(F.round(size * F.col("_plan.cut_share")).cast("long")))
    return (
        docs.drop(*new)
        .withColumn("_size", count_words(F.col("text")))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumns({
            "size": size,
            "source_size": F.col("_plan.source_size"),
            "target": F.col("_plan.target"),
            "taken": size * F.col("_plan.epochs") + extra,
        })
        .drop("_size", "_source", "_plan")
    )


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """Turn the plan of ``mix_sources`` into the rows of the mix.

    A document is repeated for every whole time it is taken; a part takes its
    first words. Documents of which nothing is taken go, except those without
    any word, which cost nothing and stay once. An ``n_chars`` column follows
    the text of the parts.
    """
    size, taken = F.col("size"), F.col("taken")
    copies = F.when(size == 0, 1).otherwise(F.ceil(taken / size)).cast("int")
    part = F.when((F.col("_copy") * size > taken), taken - (F.col("_copy") - 1) * size)
    pieces = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    head = F.array_join(F.slice(pieces, 1, F.col("_part").cast("int")), "")
    rows = (mixed.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).withColumn("_part", part)
            .withColumn("text", F.when(F.col("_part").isNull(), F.col("text")).otherwise(head)))
    if "n_chars" in mixed.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("_part").isNull(), F.col("n_chars"))
                               .otherwise(F.char_length("text").cast("long")))
    return rows.drop("_copy", "_part", "size", "source_size", "target", "taken")


def cycle_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Give the sources, in code-point order with null last, the given weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words the default mix takes from every document of the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, cycle_weights).select("doc_id", "size", "source_size", "target", "taken")


def _order(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(column))


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source`` with null as a value."""
    return left.join(right.withColumnRenamed("source", "_source"),
                     F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")
