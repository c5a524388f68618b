"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.tables import materialise


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component`` (its smallest node).

    Each step points every node at the smallest node it knows and then follows
    that pointer once more, which halves the distance to the smallest node.
    Minima are taken before rows are exchanged, so a node with very many links
    costs no more than others. Nodes without links do not occur.
    """
    edges = links.select(F.col(left).alias("node"), F.col(right).alias("other")).where("node != other")
    edges = materialise(edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other"))),
                        "component-edges")
    labels = materialise(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")),
                         "component-labels")
    while True:
        heard = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                 .groupBy("node").agg(F.min("component").alias("heard")))
        step = (labels.join(heard, "node")
                .select("node", "component", F.least("component", "heard").alias("nearer")))
        step = materialise(step, "component-step")
        jump = step.select(F.col("node").alias("nearer"), F.col("nearer").alias("farther"))
        moved = materialise(step.join(jump, "nearer").select("node", F.col("farther").alias("next"), "component"),
                            "component-labels")
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("next != component").isEmpty():
            return labels
