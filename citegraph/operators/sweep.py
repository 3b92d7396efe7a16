"""Values that sweep once through an acyclic graph, from its starts to its ends.

A vertex is settled when all vertices that link to it are. Each link then
carries one value, once, however long the chains are. Vertices are dealt into
ranges of an order that most links follow, such as the date. Within a range
values travel in one task, and links between ranges are joined by Spark, so
there are about as many steps as ranges, not as levels.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citegraph.operators.positions import global_positions
from citegraph.session import cut_lineage, shuffle_partitions

_ROWS = "part int, id bigint, value double, waiting bigint, settled boolean"


def ranges(vertices: DataFrame, hint: DataFrame | None = None, least: int = 4096, most: int = 1 << 20) -> DataFrame:
    """``id, part`` per row of ``vertices``: up to 16 ranges of at least ``least`` vertices, more if they would exceed ``most``.

    ``hint`` has a ``level`` per ``id`` that most links follow. Any order gives the same results in more steps.
    """
    vertices = cut_lineage(vertices)
    count = vertices.count()
    parts = max(min(16, math.ceil(count / least)), math.ceil(count / most), 1)
    if hint is not None:
        vertices = vertices.join(hint.groupBy("id").agg(F.max("level").alias("level")), "id", "left")
    placed = global_positions(vertices, ["level", "id"] if hint is not None else ["id"])
    return cut_lineage(placed.select("id", F.floor(F.col("position") * parts / max(count, 1)).cast("int").alias("part")))


def _settle(links: pd.DataFrame, rows: pd.DataFrame, meet: np.ufunc, step: float) -> pd.DataFrame:
    """The open vertices of one range after the values that arrived, and those they set free, went on inside it."""
    arrived = rows["settled"].to_numpy(bool)
    own, news = rows[~arrived].sort_values("id"), rows[arrived]
    ids, value, waiting = (own[c].to_numpy(copy=True) for c in ("id", "value", "waiting"))
    at = np.searchsorted(ids, news["id"].to_numpy())
    value[at] = meet(value[at], news["value"].to_numpy())
    waiting[at] -= news["waiting"].to_numpy()
    # Links of vertices settled before have carried their value already.
    links = links[np.isin(links["id"].to_numpy(), ids)].sort_values("id")
    source, target = (np.searchsorted(ids, links[c].to_numpy()) for c in ("id", "next"))
    first, last = (np.searchsorted(source, np.arange(len(ids)), side) for side in ("left", "right"))
    free = np.flatnonzero(waiting == 0)
    while free.size:
        size = (last - first)[free]
        out = np.repeat(first[free] - np.cumsum(size) + size, size) + np.arange(size.sum())
        meet.at(value, target[out], value[source[out]] + step)
        np.subtract.at(waiting, target[out], 1)
        free = np.unique(target[out])
        free = free[waiting[free] == 0]
    return pd.DataFrame({"part": own["part"].to_numpy(), "id": ids, "value": value, "waiting": waiting, "settled": waiting == 0})


def sweep(
    links: DataFrame, start: DataFrame, meet: np.ufunc, gather: Callable[[Column, float], Column], step: float = 0.0
) -> DataFrame:
    """``part, id, value`` per vertex once all values have met.

    ``links`` has distinct rows ``part, id, next_part, next`` without cycles,
    ``start`` has ``part, id, value``. A link carries the value of its start plus
    ``step``. Values that meet are combined by ``meet``, and by the aggregate
    ``gather``, which is told the greatest value so far.
    """
    partitions = shuffle_partitions(links.sparkSession)
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    # A name of its own tells the column from that of the rows it is grouped with.
    inner = links.where("part = next_part").select(F.col("part").alias("within"), "id", "next")
    inner = inner.repartition(partitions, "within").persist(StorageLevel.MEMORY_AND_DISK)
    outer = links.where("part != next_part").repartition(partitions, "part", "id").persist(StorageLevel.MEMORY_AND_DISK)
    met = links.groupBy(F.col("next_part").alias("part"), F.col("next").alias("id")).agg(F.count(F.lit(1)).alias("waiting"))
    rows = start.join(met, ["part", "id"], "left").select(
        "part", "id", "value", F.coalesce("waiting", F.lit(0)).alias("waiting"), F.lit(False).alias("settled")
    )
    done = []
    try:
        while True:
            now = inner.groupBy("within").cogroup(rows.groupBy("part")).applyInPandas(
                lambda a, b: _settle(a, b, meet, step) if len(b) else b, _ROWS
            )
            now = cut_lineage(now)
            fresh, top = now.where("settled").agg(F.count(F.lit(1)), F.max("value")).first()
            done.append(now.where("settled").select("part", "id", "value"))
            if not fresh:
                break
            news = outer.join(done[-1], ["part", "id"]).groupBy(F.col("next_part").alias("part"), F.col("next").alias("id"))
            news = news.agg(gather(F.col("value") + step, top + step).alias("value"), F.count(F.lit(1)).alias("waiting"))
            rows = now.where("NOT settled").unionByName(news.withColumn("settled", F.lit(True)))
    finally:
        for held in (links, inner, outer):
            held.unpersist()
    return cut_lineage(reduce(DataFrame.unionByName, done).coalesce(partitions))


def _add_up(links: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` of one range after their values went on along its own links until none was left."""
    rows = rows.sort_values("id")
    ids, value = rows["id"].to_numpy(), rows["value"].to_numpy(copy=True)
    source, target = (np.searchsorted(ids, links[c].to_numpy()) for c in ("id", "next"))
    share, moving = links["w"].to_numpy(), value
    while moving.any():
        moving = np.bincount(target, moving[source] * share, len(ids))
        value = value + moving
    return pd.DataFrame({"part": rows["part"].to_numpy(), "id": ids, "value": value})


def flow(links: DataFrame, start: DataFrame) -> DataFrame:
    """``id, value`` per vertex: its own value and, times the link's ``w``, that of every vertex that links to it.

    ``links`` has ``part, id, next_part, next, w`` without cycles and never
    leads to an earlier part. ``start`` has one row ``part, id, value`` for each
    vertex. Parts are settled in turn, so each link carries its value once. Steps
    shuffle least if ``links`` come partitioned by ``id``.
    """
    partitions = shuffle_partitions(links.sparkSession)
    # In the order of parts, so that a step skips the stored rows of others.
    links = links.sortWithinPartitions("part", "id").persist(StorageLevel.MEMORY_AND_DISK)
    last = start.agg(F.max("part")).first()[0]
    news, done = [start.select("part", "id", "value")], []
    try:
        for part in range(last + 1):
            here = F.col("part") == part
            rows = reduce(DataFrame.unionByName, [n.where(here) for n in news]).groupBy("part", "id").agg(F.sum("value").alias("value"))
            # A name of its own tells the column from that of the rows it is grouped with.
            inner = links.where(here & (F.col("next_part") == part)).select(F.col("part").alias("within"), "id", "next", "w")
            now = inner.groupBy("within").cogroup(rows.groupBy("part")).applyInPandas(_add_up, "part int, id bigint, value double")
            done.append(now.persist(StorageLevel.MEMORY_AND_DISK))
            if part == last:
                break
            sent = links.where(here & (F.col("next_part") != part)).drop("part").join(done[-1].select("id", "value"), "id")
            sent = sent.groupBy(F.col("next_part").alias("part"), F.col("next").alias("id")).agg(F.sum(F.col("value") * F.col("w")).alias("value"))
            # These are a small share of all rows, and every later step reads them.
            news.append(cut_lineage(sent.coalesce(max(partitions // 8, 1))))
            if len(news) > 24:
                waiting = reduce(DataFrame.unionByName, news).where(F.col("part") > part)
                news = [cut_lineage(waiting.groupBy("part", "id").agg(F.sum("value").alias("value")))]
        return cut_lineage(reduce(DataFrame.unionByName, done).select("id", "value").coalesce(partitions))
    finally:
        for held in (links, *done):
            held.unpersist()
