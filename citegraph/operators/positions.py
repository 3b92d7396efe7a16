"""Global row positions in a sort order, without a single-task window.

``row_number()`` over an unpartitioned window funnels the whole table
through one task. Instead the table is range-partitioned on the sort keys
(Spark samples the keys to balance the ranges), each partition is sorted,
and a row's position is the number of rows in earlier partitions plus its
index inside its own partition. Only one small table — one row per
partition — is aggregated and broadcast.

A unique tie-breaker taken from the materialised input joins the sort
keys, so even a key shared by a third of all rows is spread over several
range partitions, and every row gets a distinct position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citegraph.session import cut_lineage, shuffle_partitions

_LOCAL_BITS = 33


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_positions(
    df: DataFrame,
    order_by: list[str | Column],
    name: str = "position",
    partitions: int | None = None,
    start: int = 0,
) -> DataFrame:
    """``df`` with a column ``name`` numbering rows in ``order_by`` order.

    Positions run from ``start`` without gaps. Rows equal in every sort
    key get distinct positions in an unspecified order.
    """
    spark = df.sparkSession
    parts = partitions or shuffle_partitions(spark)
    keys = [_as_col(c) for c in order_by]
    tagged = cut_lineage(df).withColumn("_tie", F.monotonically_increasing_id())
    ranged = (
        tagged.repartitionByRange(parts, *keys, F.col("_tie"))
        .sortWithinPartitions(*keys, F.col("_tie"))
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    # One row per range partition: a bounded table, safe for one task.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_c").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + F.col("_local") + F.lit(start)).cast("bigint")
    )
    return out.drop("_tie", "_mid", "_part", "_local", "_off")


def chronological_positions(
    df: DataFrame, date_col: str = "publication_date", id_col: str = "id", name: str = "position"
) -> DataFrame:
    """Positions from 0 in ``(date, id)`` order, the order of age normalisation."""
    return global_positions(df, [date_col, id_col], name=name)


def mean_ranks(df: DataFrame, col: str, name: str) -> DataFrame:
    """``df`` with ``name``: the rank of ``col`` from 1, where equal values share the mean of their ranks.

    Only distinct values are put in order, each with its number of rows.
    """
    values = global_positions(df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")), [col], name="_place")
    block = F.floor(F.col("_place") / 65_536)
    values = cut_lineage(values.withColumn("_block", block))
    sums = values.groupBy("_block").agg(F.sum("_n").alias("_sum"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_block", F.coalesce(F.sum("_sum").over(before(Window.orderBy("_block"))), F.lit(0)).alias("_start"))
    inside = F.coalesce(F.sum("_n").over(before(Window.partitionBy("_block").orderBy("_place"))), F.lit(0))
    ranked = values.withColumn("_before", inside).join(starts, "_block").select(
        col, (F.col("_start") + F.col("_before") + (F.col("_n") + 1) / 2).alias(name)
    )
    return df.join(ranked, col)


def rank_correlation(df: DataFrame, a: str, b: str) -> float | None:
    """Linear correlation of the mean ranks of two columns; ``None`` if either is the same in all rows."""
    ranked = mean_ranks(mean_ranks(df.select(a, b), a, "_ra"), b, "_rb")
    spread = F.stddev_pop("_ra") * F.stddev_pop("_rb")
    return ranked.agg(F.try_divide(F.covar_pop("_ra", "_rb"), spread)).first()[0]
