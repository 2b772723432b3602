"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Links each node's neighbours to the least of them (``only_smaller``: those not above the node, and itself)."""
    if only_smaller:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = near.join(least, "u")
    linked = linked.select(F.col("v").alias("a"), F.col("m").alias("b")) if only_smaller else linked.filter("v > u").select(
        F.col("v").alias("a"), F.col("m").alias("b")
    )
    if only_smaller:
        linked = linked.union(least.select("u", "m"))
    return linked.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is named by its least node.

    Alternates two steps that hang each node's neighbours on the least of them, until every node hangs on its
    component's least one. The number of rounds grows with the logarithm of the longest path.
    """
    edges = edges.select("a", "b").filter("a <> b").distinct().checkpoint()
    while True:
        edges = _star(_star(edges, False), True).checkpoint()
        # Done once every node hangs on one other node, on which nothing but such nodes hang.
        ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
        ends = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.filter("up + down > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
