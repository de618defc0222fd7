"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import stored


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: link the neighbours ``v`` of every ``u`` to the least node around ``u``.

    The least node is an aggregate, joined back, so that a node with very many
    neighbours is never gathered in one task.
    """
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    linked = edges.join(least, "u")
    if larger_only:
        linked = linked.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        own = least.select("u", F.col("least").alias("v"))
        linked = linked.select(F.col("v").alias("u"), F.col("least").alias("v")).union(own)
    return linked.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (u, v)``; the root is the least node reachable.

    Large and small star steps alternate until every node points straight at
    its root, which takes a number of rounds that grows with the logarithm of
    the component's size. Nodes without an edge do not appear; loops, repeated
    edges and an empty table are fine.
    """
    edges = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _point_to_least(both, larger_only=True)
        edges = stored(_point_to_least(large, larger_only=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
