"""The chains of citations that carry most of the flow of knowledge.

A full path follows citations from a work that nobody cites to one that
cites nobody. An edge's weight is the number of full paths through it: the
paths that lead to its citing end times those that go on from its cited end.
Both are counted together, as logarithms, since they soon exceed any number.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citegraph.operators.graph import graph_vertices, require_dag
from citegraph.operators.sweep import ranges, sweep
from citegraph.session import cut_lineage

#: Values whose logarithms lie in one range of this width are added up as plain numbers.
RANGE = 512
#: Logarithms that differ by less are ties.
TIE = 1e-9


def log_sum(log: Column, ranges: int) -> Column:
    """Aggregate: logarithm of the sum of the values whose logarithms are given, up to ``RANGE * ranges``; nulls count nothing."""
    at = F.floor(log / RANGE)
    sums = [F.ln(F.sum(F.when(at == k, F.exp(log - RANGE * k)))) + RANGE * k for k in range(ranges)]
    top = F.greatest(*sums, F.lit(None).cast("double"))
    return top + F.ln(sum((F.coalesce(F.exp(s - top), F.lit(0.0)) for s in sums), F.lit(0.0)))


def _gathered(log: Column, top: float) -> Column:
    """Aggregate: :func:`log_sum` of logarithms up to ``top``."""
    return log_sum(log, int(top // RANGE) + 1)


def _path_counts(both: DataFrame, vertices: DataFrame) -> DataFrame:
    """``part, id, value``: logarithm of the number of paths that reach each vertex along ``both``'s links."""
    met = both.select(F.col("next_part").alias("part"), F.col("next").alias("id"), F.lit(float("-inf")).alias("value")).distinct()
    return sweep(both, vertices.join(met, ["part", "id"], "left").fillna(0.0, "value"), np.logaddexp, _gathered)


def _both_ways(down: DataFrame, up: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links and vertices to sweep ``down`` from citing to cited works and ``up`` the other way; parts of the latter are negative."""
    source, target = (parts.select(F.col("id").alias(end), F.col("part").alias(f"_{end}")) for end in ("source", "target"))
    down, up = (edges.select("source", "target").join(source, "source").join(target, "target") for edges in (down, up))
    links = down.select(F.col("_source").alias("part"), F.col("source").alias("id"), F.col("_target").alias("next_part"), F.col("target").alias("next"))
    links = links.unionByName(
        up.select(
            (-1 - F.col("_target")).alias("part"),
            F.col("target").alias("id"),
            (-1 - F.col("_source")).alias("next_part"),
            F.col("source").alias("next"),
        )
    )
    return links, parts.unionByName(parts.select("id", (-1 - F.col("part")).alias("part")))


def main_paths(edges: DataFrame, hint: DataFrame | None = None) -> DataFrame:
    """``source, target, log_paths, main`` per distinct edge of an acyclic graph.

    ``log_paths`` is the natural logarithm of the number of full paths
    through the edge. Main are the edges with most paths of all, and from
    there on, in both directions, those with most paths at each vertex
    reached; ties are all followed. Raises
    :class:`citegraph.operators.graph.CyclicGraphError` on a cycle.
    """
    require_dag(edges, hint)
    pairs = cut_lineage(edges.select("source", "target").distinct())
    parts = ranges(graph_vertices(pairs), hint)
    both, vertices = _both_ways(pairs, pairs, parts)
    counts = _path_counts(both, vertices)
    before = counts.where("part >= 0").select(F.col("id").alias("source"), F.col("value").alias("_before"))
    after = counts.where("part < 0").select(F.col("id").alias("target"), F.col("value").alias("_after"))
    weighed = pairs.join(before, "source").join(after, "target").withColumn("log_paths", F.col("_before") + F.col("_after"))
    most = {end: weighed.groupBy(end).agg(F.max("log_paths").alias(f"_of_{end}")) for end in ("source", "target")}
    top = F.broadcast(weighed.agg(F.max("log_paths").alias("_top")))  # one row
    known = cut_lineage(
        weighed.join(most["source"], "source").join(most["target"], "target").join(top).select(
            "source",
            "target",
            "log_paths",
            (F.col("log_paths") > F.col("_top") - TIE).alias("first"),
            (F.col("log_paths") > F.col("_of_source") - TIE).alias("onward"),
            (F.col("log_paths") > F.col("_of_target") - TIE).alias("back"),
        )
    )
    # Follow the best edges from the ends of the first ones.
    best, vertices = _both_ways(known.where("onward"), known.where("back"), parts)
    begins = known.where("first").select(F.explode(F.expr("array((target AS id, true AS down), (source AS id, false AS down))")).alias("b"))
    begins = begins.select("b.*").distinct().withColumn("first", F.lit(1.0))
    start = vertices.withColumn("down", F.col("part") >= 0).join(begins, ["id", "down"], "left")
    start = start.select("part", "id", F.coalesce("first", F.lit(0.0)).alias("value"))
    reached = sweep(best, start, np.maximum, lambda value, _: F.max(value)).where("value > 0")
    onward = reached.where("part >= 0").select(F.col("id").alias("source"), F.lit(True).alias("_down"))
    back = reached.where("part < 0").select(F.col("id").alias("target"), F.lit(True).alias("_up"))
    on_path = F.expr("first OR (onward AND _down IS NOT NULL) OR (back AND _up IS NOT NULL)")
    return known.join(onward, "source", "left").join(back, "target", "left").select(
        "source", "target", "log_paths", on_path.alias("main")
    )
