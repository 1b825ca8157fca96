"""Connected components of an undirected graph, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.arrays import stored


def _to_least(edges: DataFrame, keep) -> DataFrame:
    """Hang the neighbours of every ``a`` that pass ``keep`` on the least of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node on an edge (``a``, ``b``); the component is its least node.

    Alternates two steps until nothing changes: larger neighbours move to a node's least
    neighbour, then smaller ones do.  Every step keeps the graph connected as it was and
    never adds edges, and the number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, F.col("b") > F.col("a")).where("a <> b").distinct()
        own = large.groupBy("a").agg(F.min("b").alias("b"))
        small = _to_least(large, F.col("b") > F.col("least")).unionByName(own).where("a <> b").distinct()
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = now
