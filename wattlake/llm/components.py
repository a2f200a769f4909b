"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.tasks import saved


# Links that one task handles; few links are not spread over many small files.
LINKS_PER_TASK = 200_000


def _both_ways(edges: DataFrame) -> DataFrame:
    turned = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return edges.select(F.inline(turned))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of an edge list ``(a, b)`` of bigints.

    The component is the smallest node that links reach.  Alternating star
    contractions hang every node on a smaller neighbour until only stars on
    the smallest nodes remain; the number of passes grows with the logarithm
    of the longest chain.  Nodes without an edge do not appear.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _checksum(edges)) != before:
        before = now
        edges = edges.coalesce(1 + now[0] // LINKS_PER_TASK)
        # every neighbour above a node moves to the node's smallest neighbour
        pairs = _both_ways(edges)
        lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        upper = pairs.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = upper.where("a <> b").distinct()
        # then each node and its smaller neighbours move to the smallest of them
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        lower = edges.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = saved(lower.where("a <> b").distinct())
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)
