"""Running totals over an order, without one task per group.

A plain window sends a whole group to one task, and one source or shard
may hold a third of all rows. Here each group is cut into slices along
the order. Sums of slices give every slice its starting total, and a
window inside each slice does the rest. With about sqrt(n) slices, both
the slices and the list of their sums stay short at any size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit_hash(*cols: str | Column) -> Column:
    """A reproducible number in [0, 1) drawn from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def running_total(
    rows: DataFrame,
    group: str,
    place: str,
    ties: list[str],
    value: str,
    name: str,
    count: int,
    span: float = 1.0,
) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` up to and including each row of its group.

    ``group`` must not be null. Rows stand in order of ``place``, a number
    from 0 to ``span`` over which they spread evenly, then of ``ties``.
    ``count`` is the number of rows. ``rows`` is read twice, so it should be
    a stored table.
    """
    slices = max(1, math.isqrt(max(count, 1)))
    cut = F.least(F.floor(F.col(place) * F.lit(slices / span)), F.lit(slices)).cast("int")
    rows = rows.withColumn("_slice", cut)
    sums = rows.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        group, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")
    )
    inside = (
        Window.partitionBy(group, "_slice")
        .orderBy(place, *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.withColumn("_local", F.sum(value).over(inside))
        .join(starts, [group, "_slice"])
        .withColumn(name, F.col("_start") + F.col("_local"))
        .drop("_slice", "_local", "_start")
    )
