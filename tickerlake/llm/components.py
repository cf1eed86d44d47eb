"""Connected components of a graph given as edges between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stored import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """For each node ``u``, the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    larger = both.where("v > u").join(_smallest(both), "u")
    return larger.select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.
    Edges point from the larger node ``u`` to the smaller ``v``."""
    least = _smallest(edges)
    moved = edges.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.select("u", F.col("least").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node
    that has an edge in ``edges`` (columns ``a`` and ``b``).

    Stars are contracted until nothing changes; each round halves the paths
    at least, and minima are aggregated before the shuffle, so a node with
    very many neighbours is no hot key. Self-loops, repeated edges and an
    empty table are fine; rows with a null end are left out.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        now = stored(_link_smaller(_link_larger(now)), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return roots.unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
