"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage


def _toward_smallest(edges: DataFrame, keep_self: bool) -> DataFrame:
    """Link every neighbour `b` of a node `a` to the smallest of them (and `a` itself)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.union(least.select("a", F.col("least").alias("b"))) if keep_self else moved).filter("a <> b")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the smallest node of its component.

    Alternates two steps until every node but the roots has its root as only neighbour:
    every node links its larger neighbours to its smallest neighbour, then every node links
    its smaller neighbours to the smallest one. Paths shrink by half each time, and no
    component is ever gathered in one place. A node without a link to another
    node is missing from the result.
    """
    edges = cut_lineage(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        if near.filter("least < a and n > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        least = near.select("a", F.least("a", "least").alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()
        edges = cut_lineage(_toward_smallest(large, keep_self=True).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def joined_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The components `classes` (node, root) after adding the edges `links` (a, b).

    Only the roots that the new edges connect are followed, not the edges that made the classes.
    """
    ends = links
    for end in ("a", "b"):
        root = classes.select(F.col("node").alias(end), F.col("root").alias("root_of_end"))
        ends = ends.join(root, end, "left").withColumn(end, F.coalesce("root_of_end", end)).drop("root_of_end")
    joined = cut_lineage(components(ends))
    moved = classes.join(joined.select(F.col("node").alias("root"), F.col("root").alias("new_root")), "root", "left")
    return moved.select("node", F.coalesce("new_root", "root").alias("root")).union(joined.join(classes, "node", "left_anti").select("node", "root"))
