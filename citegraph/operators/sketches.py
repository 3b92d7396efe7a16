"""Approximate summaries for sizing runs and spotting skew.

All are mergeable sketches computed by Spark's built-in aggregates, so they
run in one pass with map-side combining and never gather raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.operators.graph import graph_vertices

#: Most items that Spark's frequent-items sketch can track.
MOST_TRACKED = 1_000_000


def approx_vertex_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct edge endpoints (HyperLogLog++)."""
    ends = edges.select(F.explode(F.array("source", "target")).alias("id"))
    return ends.agg(F.approx_count_distinct("id", rsd).cast("double").alias("vertices"))


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with exact counts.

    Two passes. A frequent-items sketch (``approx_top_k``) over the whole
    column proposes candidates. It is sized by ``share`` so that its error
    stays below half of it: every value at or above ``share`` is then among
    the at most ``2 / share`` values estimated at half of it. These are
    counted exactly in a second scan. Nulls are never reported but count in
    the total. A share that needs a larger sketch than Spark offers raises
    ``ValueError``.
    """
    if not 0.0 < share < 1.0:
        raise ValueError(f"share must lie strictly between 0 and 1, got {share!r}")
    candidates, tracked = math.ceil(2 / share), max(16384, math.ceil(8 / share))
    if tracked > MOST_TRACKED:
        raise ValueError(f"share must be at least {8 / MOST_TRACKED:g}, got {share!r}")
    spark = df.sparkSession
    totals = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{column}`, {candidates}, {tracked})").alias("top"),
    ).first()
    n = int(totals["n"])
    floor = share * n / 2.0
    picked = [(r["item"],) for r in totals["top"] or [] if r["item"] is not None and r["count"] >= floor]
    kind = df.schema[column].dataType.simpleString()
    wanted = spark.createDataFrame(picked, f"`{column}` {kind}")  # at most 2 / share rows
    counted = df.join(F.broadcast(wanted), column, "left_semi").groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(F.col("n_rows") >= F.lit(share * n))


def quarter_quantiles(full: DataFrame, value: str = "rescaled_pr", period: str = "quarter", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of ``value`` per period."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75, 0.9], accuracy)
    return full.groupBy(period).agg(q.alias("_q")).select(
        period,
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        F.col("_q")[3].alias("q90"),
    )


__all__ = ["approx_vertex_count", "graph_vertices", "heavy_hitters", "quarter_quantiles"]
