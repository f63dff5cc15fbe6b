"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenload.llm.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b).

    In every round each node first links its larger neighbours, then its
    smaller ones, to the smallest node it knows.  Both steps keep the
    components, and the number of rounds grows with the logarithm of the
    longest path.  Returns (node, component); nodes without an edge to another
    node, and smallest nodes, are left out.
    """
    links = stage(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    while True:
        both = links.union(links.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("root"))
        least = least.select("node", F.least("node", "root").alias("root"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        moved = large.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stage(moved.union(least).distinct(), "links")
        roots = links.select(F.col("root").alias("node")).distinct()
        several = links.groupBy("node").count().where("count > 1")
        if several.isEmpty() and links.join(roots, "node", "left_semi").isEmpty():
            return links.select("node", F.col("root").alias("component"))
