"""Structural operators on an edge list ``(source, target)``.

Direction is citing → cited. The vertex set is the set of edge endpoints,
so a publication without any edge is not a vertex. Parallel edges are
kept as such wherever counts matter.

Iterative operators (cycle check, cycle trimming) run one small
Spark job per round and cut lineage with reliable checkpoints, so a lost
executor recomputes at most a few rounds and the logical plan stays small.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.operators.sweep import ranges, sweep
from citegraph.session import cut_lineage


class CyclicGraphError(ValueError):
    """Raised when an operation that needs an acyclic citation graph meets a cycle."""


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids at either end of an edge."""
    return edges.select(F.col("source").alias("id")).union(edges.select(F.col("target").alias("id"))).distinct()


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree`` per vertex; repeated edges count each time.

    One aggregation over both endpoint columns; partial aggregation merges
    hot ids map-side before the shuffle.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("source").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("target").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.i").cast("bigint").alias("in_degree"),
        F.sum("e.o").cast("bigint").alias("out_degree"),
    )


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(source, target)`` pairs with their multiplicity ``n``."""
    return edges.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


# Potential values pack (day, bump) into one long: day * 2**24 + bump.
_BUMP_BITS = 24


def _violations(pairs: DataFrame, potential: DataFrame) -> DataFrame:
    ps = potential.select(F.col("id").alias("source"), F.col("phi").alias("phi_s"))
    pt = potential.select(F.col("id").alias("target"), F.col("phi").alias("phi_t"))
    return pairs.join(ps, "source").join(pt, "target").where(F.col("phi_s") <= F.col("phi_t"))


def topological_levels(pairs: DataFrame, hint: DataFrame, rounds: int = 16) -> DataFrame | None:
    """``id, level`` per vertex with a lower level at the target of every one of ``pairs``, made from those in ``hint``.

    Such levels prove the graph acyclic. Where they do not fall, the source is
    raised above its children, at most ``rounds`` times; on a DAG this
    converges after as many rounds as the longest chain of violations, on a
    cyclic graph it never does. ``None`` means "unknown".
    """
    potential = graph_vertices(pairs).join(hint.select("id", "level"), "id", "left").select(
        "id", (F.coalesce(F.col("level"), F.lit(0)) * F.lit(1 << _BUMP_BITS)).alias("phi")
    )
    potential = cut_lineage(potential)
    unsure = pairs
    for _ in range(rounds + 1):
        bumps = cut_lineage(
            _violations(unsure, potential).groupBy("source").agg((F.max("phi_t") + 1).alias("bump"))
        )
        if bumps.isEmpty():
            return potential.select("id", F.col("phi").alias("level"))
        potential = cut_lineage(
            potential.join(bumps.withColumnRenamed("source", "id"), "id", "left").select(
                "id", F.greatest(F.col("phi"), F.coalesce(F.col("bump"), F.col("phi"))).alias("phi")
            )
        )
        # Only edges to a raised vertex can be out of order now.
        unsure = pairs.join(bumps.select(F.col("source").alias("target")), "target", "left_semi")
    return None


def cycle_core(edges: DataFrame) -> DataFrame:
    """Largest set of distinct pairs in which every source is also a target
    and every target also a source, with ``n`` edge rows per pair.

    Computed by repeatedly trimming pairs whose source nobody cites or
    whose target cites nothing. Empty exactly when the graph is acyclic;
    self-loops always remain.
    """
    return _trimmed(cut_lineage(distinct_edges(edges)))


def _trimmed(core: DataFrame) -> DataFrame:
    size = core.count()
    while size:
        sources = core.select(F.col("source").alias("v")).distinct()
        targets = core.select(F.col("target").alias("v")).distinct()
        trimmed = core.join(targets, core.source == targets.v, "left_semi").join(
            sources, core.target == sources.v, "left_semi"
        )
        core = cut_lineage(trimmed)
        new_size = core.count()
        if new_size == size:
            break
        size = new_size
    return cut_lineage(core.select("source", "target", F.col("n").cast("bigint").alias("n")))


def edges_on_cycles(edges: DataFrame, hint: DataFrame | None = None, repair_rounds: int = 16) -> DataFrame:
    """The rows of :func:`cycle_core`, mostly without trimming when there are none.

    With ``hint`` — a candidate level per id such as the publication date —
    acyclicity is usually proven in one pass: levels that strictly decrease
    along every edge are a topological order. The proof is checked on every
    edge, so inconsistent dates cannot fake it; if it cannot be completed,
    exact trimming decides.
    """
    pairs = cut_lineage(distinct_edges(edges))
    if pairs.isEmpty() or (hint is not None and topological_levels(pairs, hint, repair_rounds) is not None):
        return pairs.limit(0)
    return _trimmed(pairs)


def is_dag(edges: DataFrame, hint: DataFrame | None = None, repair_rounds: int = 16) -> bool:
    """True when the graph has no directed cycle (a self-loop is a cycle).

    ``hint`` saves work, see :func:`edges_on_cycles`.
    """
    return edges_on_cycles(edges, hint, repair_rounds).isEmpty()


def require_dag(edges: DataFrame, hint: DataFrame | None = None) -> None:
    """Raise :class:`CyclicGraphError` unless the graph is acyclic."""
    if not is_dag(edges, hint):
        raise CyclicGraphError(
            "the citation graph has a directed cycle; run cycle_edges to list the edges involved"
        )


def citation_depth(edges: DataFrame, hint: DataFrame | None = None) -> DataFrame:
    """``id, depth`` per vertex: the longest directed path (in edges) starting at it.

    A vertex is one step above the deepest one it cites, so depths sweep from
    cited to citing works, over each edge once. Raises
    :class:`CyclicGraphError` on a cycle; ``hint`` saves work in the check,
    see :func:`edges_on_cycles`, and in the sweep.
    """
    require_dag(edges, hint)
    pairs = edges.select("source", "target").distinct()
    parts = ranges(graph_vertices(edges), hint)
    cited, citing = parts.withColumnRenamed("id", "target"), parts.select(F.col("id").alias("source"), F.col("part").alias("next_part"))
    links = pairs.join(cited, "target").join(citing, "source")
    found = sweep(
        links.select("part", F.col("target").alias("id"), "next_part", F.col("source").alias("next")),
        parts.withColumn("value", F.lit(0.0)),
        np.maximum,
        lambda value, _: F.max(value),
        step=1.0,
    )
    return found.select("id", F.col("value").cast("bigint").alias("depth"))
