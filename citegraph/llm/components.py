"""Connected components of an edge table, by alternating star steps.

Each step points the neighbours of a node at the smallest node they know.
A component becomes a star around its smallest member after a number of
steps that grows with the logarithm of its size. Minima are combined
before each shuffle, and a node with very many edges only meets one row of
minima in a join. The minima are stored first: Spark splits a node's edges
over several tasks only if the join does not share its shuffle with a grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.llm.storage import stored


def _pointed(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node ``u`` to the least node in its neighbourhood."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    least = stored(least.select("u", F.least("u", "m").alias("m")), "minima")
    met = edges.join(least, "u")
    if larger_only:
        return met.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    near = met.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return near.unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component`` for every node with an edge to another node.

    ``component`` is the smallest node reachable. Repeated edges, loops and
    edges with a null end change nothing. No edges give no rows.
    """
    oriented = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    )
    now = stored(oriented.distinct(), "edges")
    mark = _mark(now)
    while mark[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        far = stored(_pointed(both, larger_only=True).distinct(), "far-edges")
        now = stored(_pointed(far, larger_only=False).where("u != v").distinct(), "edges")
        mark, last = _mark(now), mark
        if mark == last:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _mark(edges: DataFrame) -> tuple:
    """Number of edges and a checksum of them, equal only when a step changed nothing."""
    return tuple(
        edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
        ).first()
    )
