"""PageRank on a citation edge list, as a distributed iteration.

With ``N`` vertices, damping ``d`` and teleport vector ``p`` (uniform
``1/N`` unless personalised), starting from ``r = 1/N``::

    r'(v) = (1 - d) p(v) + d (sum over edges u->v of r(u) / out_degree(u)
                              + p(v) * sum over dangling u of r(u))

until the L1 change ``sum |r' - r|`` of a round is below ``epsilon`` or the
round cap is reached. A dangling vertex cites nothing; its mass follows
``p``, so scores always sum to 1. Parallel edges count as separate links.

Each round is one join of the link table with the rank table plus one
aggregation by target; only two scalars per round (the change and the
dangling mass) reach the driver. The link table ``(source, target, w)``
is built once and kept hash-partitioned and sorted by ``source`` while the
rounds run, so they never reshuffle it: only the rank vector moves. Lost
parts of it are rebuilt from a checkpoint.

``method="series"`` reaches the same fixed point faster on acyclic graphs:
because dangling mass follows ``p``, PageRank equals ``x / sum(x)`` with
``x = m0 + m1 + ...``, ``m0 = p`` and ``m(k+1)(v) = d * sum m_k(u) / out(u)``.
No round needs a number from the driver, so several share one Spark job, and
links of vertices that the walk has left are skipped. It does not reproduce the
round count of power iteration, which :func:`pagerank` reports for
``method="power"``, and is left for it when the round cap could bind.

With topological levels, such as those made from publication dates, the series
needs no rounds: ``x(v) = p(v) + d * sum x(u) / out(u)`` is final as soon as all
vertices that link to ``v`` are, so each link carries its share only once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.operators.graph import distinct_edges, graph_vertices, require_dag, topological_levels, vertex_degrees
from citegraph.operators.sweep import flow, ranges
from citegraph.session import cut_lineage, materialize, shuffle_partitions


@dataclass
class PageRankResult:
    """Scores ``id, pagerank`` plus the convergence record of the run."""

    ranks: DataFrame
    iterations: int
    last_change: float


def teleport_shares(weights: DataFrame, vertices: DataFrame) -> DataFrame:
    """Check teleport weights against the vertex set and normalise them.

    One row per weight row: ``id, weight, is_vertex, usable, share``. A row
    is usable when its id is a vertex and its weight is positive (null is
    not); usable shares sum to 1, the others are null.
    """
    v = vertices.select(F.col("id").alias("_vid")).distinct()
    flagged = weights.join(v, weights["id"] == v["_vid"], "left").select(
        F.col("id"),
        F.col("weight").cast("double").alias("weight"),
        F.col("_vid").isNotNull().alias("is_vertex"),
    )
    flagged = flagged.withColumn(
        "usable", F.col("is_vertex") & F.coalesce(F.col("weight") > 0, F.lit(False))
    )
    total = flagged.where("usable").agg(F.sum("weight").alias("_total"))
    return flagged.crossJoin(F.broadcast(total)).select(
        "id",
        "weight",
        "is_vertex",
        "usable",
        F.when(F.col("usable"), F.col("weight") / F.col("_total")).alias("share"),
    )


def _teleport(degrees: DataFrame, n: int, teleport: DataFrame | None) -> DataFrame:
    base = degrees.select("id", (F.col("out_degree") == 0).alias("dangling"))
    if teleport is None:
        return base.withColumn("p", F.lit(1.0 / n))
    shares = teleport_shares(teleport, degrees.select("id"))
    bad = shares.where(F.col("weight") < 0).limit(1).count()
    if bad:
        raise ValueError("teleport weights must not be negative")
    usable = shares.where("usable").select("id", F.col("share").alias("p"))
    if usable.limit(1).count() == 0:
        raise ValueError("no usable teleport weight: all are zero, null or off the graph")
    return base.join(usable, "id", "left").select("id", "dangling", F.coalesce(F.col("p"), F.lit(0.0)).alias("p"))


def _links(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    links = (
        distinct_edges(edges)
        .join(degrees.select(F.col("id").alias("source"), "out_degree"), "source")
        .select("source", "target", (F.col("n") / F.col("out_degree")).alias("w"))
    )
    return cut_lineage(links)


def _kept_by_source(links: DataFrame) -> DataFrame:
    """``links`` kept in the order of the joins; a checkpoint forgets how rows are partitioned, a persisted table does not."""
    by_source = links.repartition(shuffle_partitions(links.sparkSession), "source").sortWithinPartitions("source")
    return by_source.persist(StorageLevel.MEMORY_AND_DISK)


def pagerank(
    edges: DataFrame,
    damping: float = 0.5,
    epsilon: float = 1e-13,
    iterations: int = 1000,
    teleport: DataFrame | None = None,
    method: str = "power",
    degrees: DataFrame | None = None,
    levels: DataFrame | None = None,
) -> PageRankResult:
    """PageRank scores of every vertex of ``edges``.

    ``teleport`` is an optional ``(id, weight)`` table for personalised
    ranking; weights are normalised over the usable rows, ids missing from
    it get no teleport mass. Works on cyclic graphs too. The rank vector
    is checkpointed every round. ``levels`` spare the series its rounds; they
    must fall along every edge, as :func:`citegraph.operators.graph.topological_levels` makes them.
    """
    if method not in ("power", "series"):
        raise ValueError(f"method must be 'power' or 'series', got {method!r}")
    d = float(damping)
    deg = degrees if degrees is not None else materialize(vertex_degrees(edges))
    n = deg.count()
    if n == 0:
        empty = deg.select("id", F.lit(None).cast("double").alias("pagerank")).limit(0)
        return PageRankResult(empty, 0, 0.0)
    base = cut_lineage(_teleport(deg, n, teleport))
    # The series gives the fixed point only, not the scores of a round at which a cap stops.
    series = method == "series" and 2 * d ** (iterations - 1) < epsilon
    if series and levels is not None:
        state = walk_down(distinct_edges(edges), deg, base.select("id", F.col("p").alias("m")), levels, d)
        return _scaled(state, 1, 0.0)
    links = _links(edges, deg)
    if series:
        return _series(links, base, d, epsilon, iterations)
    links = _kept_by_source(links)
    try:
        return _power(links, base, n, d, epsilon, iterations)
    finally:
        links.unpersist()


def _power(links, base, n, d, epsilon, iterations) -> PageRankResult:
    spark = links.sparkSession
    ranks = cut_lineage(
        base.withColumn("r", F.lit(1.0 / n)).repartition(shuffle_partitions(spark), "id")
    )
    dangling_mass = base.where("dangling").count() / n
    change = float("inf")
    rounds = 0
    while rounds < iterations:
        rounds += 1
        contrib = (
            links.join(ranks.select(F.col("id").alias("source"), "r"), "source")
            .groupBy(F.col("target").alias("id"))
            .agg(F.sum(F.col("r") * F.col("w")).alias("s"))
        )
        new = ranks.join(contrib, "id", "left").select(
            "id",
            "dangling",
            "p",
            F.col("r").alias("r_prev"),
            (
                F.lit(1.0 - d) * F.col("p")
                + F.lit(d) * (F.coalesce(F.col("s"), F.lit(0.0)) + F.col("p") * F.lit(dangling_mass))
            ).alias("r"),
        )
        # The round refers to the previous ranks twice, so its lineage is
        # cut every round; the checkpoint is also what survives a lost executor.
        new = cut_lineage(new)
        stats = new.agg(
            F.sum(F.abs(F.col("r") - F.col("r_prev"))).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("r")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        change = float(stats["change"])
        dangling_mass = float(stats["dangling"])
        ranks = new.drop("r_prev")
        if change < epsilon:
            break
    return PageRankResult(ranks.select("id", F.col("r").alias("pagerank")), rounds, change)


def walk_on(moves: DataFrame, state: DataFrame, damping: float) -> DataFrame:
    """One round of the walk: ``id, m, x`` after all mass ``m`` moved along the links.

    ``m`` is the mass that reached a vertex in the last round, ``x`` the sum
    over all rounds. A move from each vertex to itself, without weight,
    takes ``x`` along, so the state is read once and n rounds have n joins.
    """
    own = F.col("w").isNull()
    moved = F.lit(damping) * F.col("m") * F.col("w")
    return (
        moves.join(state.withColumnRenamed("id", "source"), "source")
        .where(own | (F.col("m") != 0))
        .groupBy(F.col("target").alias("id"))
        .agg(
            F.sum(F.when(own, 0.0).otherwise(moved)).alias("m"),
            F.sum(F.when(own, F.col("x")).otherwise(0.0)).alias("_before"),
        )
        .select("id", "m", (F.col("_before") + F.col("m")).alias("x"))
    )


def walk_out(
    links: DataFrame, vertices: DataFrame, state: DataFrame, damping: float, epsilon: float, iterations: int, batch: int = 8
) -> tuple[DataFrame, int, float]:
    """Let the mass in ``state`` (``id, m, x``) walk until less than ``epsilon`` is on its way.

    ``links`` has ``source, target, w``. Vertices that the walk never meets
    need no row in ``state`` and get none. ``batch`` rounds share one Spark
    job, the last one only those that are needed; returns the state, the number
    of rounds and the mass still moving.
    """
    stay = vertices.select(F.col("id").alias("source"), F.col("id").alias("target"), F.lit(None).cast("double").alias("w"))
    moves = links.select("source", "target", "w").unionByName(stay)
    moves = _kept_by_source(moves)
    rounds, remaining, due = 0, float("inf"), batch
    try:
        while rounds < iterations and remaining >= epsilon:
            for _ in range(min(batch, due, iterations - rounds)):
                state = walk_on(moves, state, damping)
                rounds += 1
            state = cut_lineage(state)
            remaining = float(state.agg(F.sum(F.abs("m"))).first()[0] or 0.0)
            if 0 < epsilon <= remaining and 0 < damping < 1:
                # A round passes on at most this share of the mass, which bounds the rounds still needed.
                due = max(1, math.ceil(math.log(epsilon / remaining, damping)))
    finally:
        moves.unpersist()
    return state, rounds, remaining


def walk_down(pairs: DataFrame, vertices: DataFrame, start: DataFrame, levels: DataFrame, damping: float) -> DataFrame:
    """``id, x`` per vertex after the mass in ``start`` (``id, m``) walked to its end, where all links lead down the ``levels``.

    ``pairs`` has ``source, target, n``, ``vertices`` has ``id, out_degree``.
    """
    parts = ranges(vertices.select("id"), levels.select("id", (-F.col("level")).alias("level")), least=1 << 16)
    to = parts.select(F.col("id").alias("target"), F.col("part").alias("next_part"))
    origin = parts.join(vertices.select("id", "out_degree"), "id")
    links = pairs.join(to, "target").withColumnRenamed("source", "id").repartition(shuffle_partitions(pairs.sparkSession), "id").join(origin, "id")
    links = links.select("part", "id", "next_part", F.col("target").alias("next"), (F.col("n") * damping / F.col("out_degree")).alias("w"))
    first = parts.join(start.select("id", "m"), "id", "left").select("part", "id", F.coalesce("m", F.lit(0.0)).alias("value"))
    return flow(links, cut_lineage(first)).withColumnRenamed("value", "x")


def _series(links, base, d, epsilon, iterations) -> PageRankResult:
    """The walk series from the teleport vector, scaled to a sum of 1."""
    start = base.select("id", F.col("p").alias("m"), F.col("p").alias("x"))
    return _scaled(*walk_out(links, base, start, d, epsilon, iterations))


def _scaled(state: DataFrame, rounds: int, remaining: float) -> PageRankResult:
    total = state.agg(F.sum("x")).first()[0]
    return PageRankResult(state.select("id", (F.col("x") / F.lit(total)).alias("pagerank")), rounds, remaining)


@dataclass
class GraphMetrics:
    """``id, pagerank, in_degree, out_degree`` per vertex, and the run record."""

    table: DataFrame
    iterations: int
    last_change: float


def graph_metrics(
    edges: DataFrame,
    damping: float = 0.5,
    epsilon: float = 1e-13,
    iterations: int = 1000,
    method: str = "power",
    teleport: DataFrame | None = None,
    hint: DataFrame | None = None,
) -> GraphMetrics:
    """Scores and degrees of an acyclic citation graph.

    Raises :class:`citegraph.operators.graph.CyclicGraphError` on a cycle,
    before any score is computed.
    """
    levels = None if hint is None else topological_levels(edges, hint)
    if levels is None:
        require_dag(edges)
    deg = materialize(vertex_degrees(edges))
    pr = pagerank(edges, damping, epsilon, iterations, teleport, method, degrees=deg, levels=levels)
    table = pr.ranks.join(deg, "id").select("id", "pagerank", "in_degree", "out_degree")
    return GraphMetrics(table, pr.iterations, pr.last_change)


__all__ = [
    "GraphMetrics",
    "PageRankResult",
    "graph_metrics",
    "graph_vertices",
    "pagerank",
    "teleport_shares",
]
