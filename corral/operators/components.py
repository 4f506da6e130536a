"""Connected components of a table of links, in a number of rounds that grows with the logarithm of a chain's length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corral.session import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, label) for each node in ``links`` (a, b): the smallest node that links lead to, itself included.

    Each round hooks every node to the smallest label next to it and then takes the label's
    own label, until nothing changes.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = cut_lineage(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).select("a", "label")
        # A node's old label learns of the smaller one too, so whole trees move at once.
        lower = near.groupBy("a").agg(F.min("label").alias("near"))
        moved = labels.join(lower, F.col("node") == F.col("a")).select("node", "label", F.least("label", "near").alias("new"))
        hooks = moved.groupBy("label").agg(F.min("new").alias("root")).withColumnRenamed("label", "old")
        changed = cut_lineage(
            moved.join(hooks, F.col("label") == F.col("old")).select("node", "label", F.least("new", "root").alias("new")), "labels"
        )
        if changed.where("new != label").isEmpty():
            return labels
        parents = changed.select(F.col("node").alias("parent"), F.col("new").alias("above"))
        labels = cut_lineage(
            changed.join(parents, F.col("new") == F.col("parent"), "left").select(
                "node", F.coalesce(F.least("new", "above"), "new").alias("label")
            ),
            "labels",
        )
