"""Age normalisation: centred rolling z-scores over the date order.

Old papers have had decades to collect citations, recent ones months, so
raw PageRank favours age. Each publication is therefore compared with its
neighbours in date order: a window of ``w`` rows centred on it, where
``w`` is the size of the busiest period (quarter by default). For
position ``p`` the window is ``p - w//2 .. p + (w-1)//2`` — an even ``w``
takes its extra row from the past.

**Block method.** ``w`` grows with the data, so a plain sliding frame
(O(n·w), one task) does not scale. Rows are cut into blocks of ``B`` rows
(``B = w`` unless that exceeds ``block_rows``). Within each block Spark
computes running count, mean, M2 (via ``var_pop``), min and max once
forwards and once backwards — frames starting at ``unboundedPreceding``
are updated incrementally, O(B) per block. A window is then the suffix of
its first block, the whole blocks in between (only when ``B < w``) and the
prefix of its last block. The pieces are merged with the pairwise
formulas of Chan, Golub and LeVeque, which never subtract large sums, so
precision holds on near-equal scores. Whole blocks in between are merged
from a dyadic table over the (small) block summary.

Each row's pieces are brought together by one aggregation keyed by
position: every summary row is sent to the positions whose window starts
or ends at it, so there are no self-joins. A window with a null value has
no statistics; a window whose values are all equal is *flat* (detected
by ``min = max``, not by a deviation near zero) and gets no z-score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citegraph.config import check_period
from citegraph.functions.dates import period_key
from citegraph.operators.positions import chronological_positions
from citegraph.session import cut_lineage

DEFAULT_BLOCK_ROWS = 1 << 21
NN_OFFSET = 1e-13


def max_period_size(df: DataFrame, period: str, date_col: str = "publication_date") -> int:
    """Row count of the busiest period; ``period`` is year, quarter or month."""
    check_period(period)
    key = F.col(period) if period in df.columns else period_key(period, F.col(date_col))
    row = df.groupBy(key.alias("_k")).count().agg(F.max("count")).first()
    return int(row[0] or 0)


def add_period(df: DataFrame, period: str, date_col: str = "publication_date") -> DataFrame:
    """Add the period key column (``year``, ``quarter`` such as ``2020-2``, or ``month``)."""
    check_period(period)
    return df.withColumn(period, period_key(period, F.col(date_col)))


def _piece_cols(prefix: str, x: Column, frame: Window) -> list[Column]:
    n = F.count(x).over(frame)
    return [
        n.alias(f"{prefix}n"),
        F.avg(x).over(frame).alias(f"{prefix}m"),
        (F.var_pop(x).over(frame) * n).alias(f"{prefix}M2"),
        F.min(x).over(frame).alias(f"{prefix}lo"),
        F.max(x).over(frame).alias(f"{prefix}hi"),
    ]


_STATS = ("n", "m", "M2", "lo", "hi")


def _merge_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge summaries ``(n, m, M2, lo, hi)`` per key, two-pass and stable."""
    first = df.groupBy(*keys).agg(
        F.sum("n").alias("_n"),
        F.sum(F.col("n") * F.col("m")).alias("_s"),
    )
    first = first.withColumn("_mean", F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")))
    joined = df.join(first, keys)
    return joined.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.first("_mean").alias("m"),
        F.sum(F.coalesce(F.col("M2"), F.lit(0.0)) + F.col("n") * F.pow(F.col("m") - F.col("_mean"), 2)).alias("M2"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )


def _middle_stats(blocks: DataFrame, ranges: DataFrame, n_blocks: int) -> DataFrame:
    """Merged summaries of whole blocks ``s+1 .. t-1`` for each ``(s, t)``."""
    levels = max(1, math.ceil(math.log2(max(2, n_blocks))))
    level = blocks.select(F.lit(0).alias("j"), F.col("k").alias("i"), *_STATS)
    tables = [level]
    for j in range(1, levels + 1):
        parent = _merge_groups(level.withColumn("i", F.floor(F.col("i") / 2)), ["i"])
        level = cut_lineage(parent.select(F.lit(j).alias("j"), "i", *_STATS))
        tables.append(level)
    tree = tables[0]
    for t in tables[1:]:
        tree = tree.unionByName(t)
    lo, hi = F.col("s") + 1, F.col("t")
    pieces = ranges.where(F.col("t") - F.col("s") >= 2).select(
        "s", "t", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("j")
    )
    pow2 = F.expr("shiftleft(CAST(1 AS BIGINT), j)")
    lj = F.floor((lo + pow2 - 1) / pow2)
    rj = F.floor(hi / pow2)
    pieces = pieces.select(
        "s",
        "t",
        "j",
        F.explode(
            F.array(
                F.when((lj < rj) & (lj % 2 == 1), lj),
                F.when((lj < rj) & (rj % 2 == 1), rj - 1),
            )
        ).alias("i"),
    ).where(F.col("i").isNotNull())
    found = pieces.join(tree, ["j", "i"])
    return _merge_groups(found, ["s", "t"]).select(
        "s", "t", *[F.col(c).alias(f"M{c}") for c in _STATS]
    )


def rolling_stats(
    positioned: DataFrame,
    value_col: str,
    w: int,
    position_col: str = "position",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Centred rolling statistics of ``value_col`` over ``w`` positions.

    ``positioned`` must number its rows ``0 .. n-1`` in ``position_col``.
    Returns every input column plus ``_win_n`` (non-null values in a
    complete window, else null), ``rescaled_mean_pr``, ``rescaled_std_pr``
    (sample deviation; null when the window is incomplete or ``w = 1``)
    and ``_flat`` (all window values equal).
    """
    if w < 1:
        raise ValueError(f"window size must be at least 1, got {w}")
    positioned = cut_lineage(positioned)
    n = positioned.count()
    block = max(1, min(int(w), int(block_rows)))
    h = w // 2
    pos = F.col(position_col)
    x = F.col(value_col).cast("double")
    blk = F.floor(pos / block)
    q = F.col("_q")
    fwd = Window.partitionBy("_blk").orderBy(q.asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy("_blk").orderBy(q.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = positioned.select(pos.alias("_q"), x.alias("_x"), blk.alias("_blk")).select(
        "_q", "_blk", *_piece_cols("P", F.col("_x"), fwd), *_piece_cols("S", F.col("_x"), bwd)
    )
    summary = cut_lineage(summary)

    row = F.struct(*[F.col(f"`{c}`") for c in positioned.columns])
    routed = summary.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("A").alias("role"),
                    (F.col("_q") + h).alias("p"),
                    *[F.col(f"S{c}").alias(c) for c in _STATS],
                ),
                F.struct(
                    F.lit("B").alias("role"),
                    (F.col("_q") - (w - 1) + h).alias("p"),
                    *[F.col(f"P{c}").alias(c) for c in _STATS],
                ),
            )
        ).alias("r")
    ).select("r.*")
    # A summary row starts the window of p = q + h when q <= n - w, and ends
    # the window of p = q - (w - 1) + h when q >= w - 1.
    routed = routed.where(
        ((F.col("role") == "A") & (F.col("p") - h <= n - w) & (F.col("p") - h >= 0))
        | ((F.col("role") == "B") & (F.col("p") + (w - 1) - h >= w - 1) & (F.col("p") + (w - 1) - h <= n - 1))
    )
    ends = routed.groupBy("p").agg(
        *[F.max(F.when(F.col("role") == "A", F.col(c))).alias(f"A{c}") for c in _STATS],
        *[F.max(F.when(F.col("role") == "B", F.col(c))).alias(f"B{c}") for c in _STATS],
    )
    gathered = positioned.select(pos.alias("p"), row.alias("_row")).join(ends, "p", "left")

    a = F.col("p") - h
    e = a + (w - 1)
    s_blk = F.floor(a / block)
    t_blk = F.floor(e / block)
    gathered = gathered.withColumn("s", s_blk).withColumn("t", t_blk)
    if block < w:
        blocks = summary.where(F.col("_q") % block == 0).select(
            F.col("_blk").alias("k"), *[F.col(f"S{c}").alias(c) for c in _STATS]
        )
        n_blocks = int(math.ceil(n / block)) if n else 0
        ranges = gathered.where(F.col("t") - F.col("s") >= 2).select("s", "t").distinct()
        middle = _middle_stats(blocks, ranges, n_blocks)
        gathered = gathered.join(middle, ["s", "t"], "left")
    else:
        gathered = gathered.select("*", *[F.lit(None).cast("double").alias(f"M{c}") for c in _STATS])

    same = F.col("s") == F.col("t")
    nA = F.coalesce(F.col("An"), F.lit(0)).cast("double")
    nM = F.coalesce(F.col("Mn"), F.lit(0)).cast("double")
    nB = F.when(same, F.lit(0.0)).otherwise(F.coalesce(F.col("Bn"), F.lit(0)).cast("double"))
    mA = F.col("Am")
    mM = F.coalesce(F.col("Mm"), mA)
    mB = F.when(same, mA).otherwise(F.coalesce(F.col("Bm"), mA))
    total = nA + nM + nB
    mean = mA + (nM * (mM - mA) + nB * (mB - mA)) / F.lit(float(w))
    m2 = (
        F.coalesce(F.col("AM2"), F.lit(0.0))
        + F.when(same, F.lit(0.0)).otherwise(F.coalesce(F.col("MM2"), F.lit(0.0)))
        + F.when(same, F.lit(0.0)).otherwise(F.coalesce(F.col("BM2"), F.lit(0.0)))
        + nA * F.pow(mA - F.col("_mean"), 2)
        + nM * F.pow(mM - F.col("_mean"), 2)
        + nB * F.pow(mB - F.col("_mean"), 2)
    )
    complete = F.col("An").isNotNull() & (same | F.col("Bn").isNotNull()) & (total == F.lit(float(w)))
    lo = F.when(same, F.col("Alo")).otherwise(F.least(F.col("Alo"), F.col("Mlo"), F.col("Blo")))
    hi = F.when(same, F.col("Ahi")).otherwise(F.greatest(F.col("Ahi"), F.col("Mhi"), F.col("Bhi")))
    out = gathered.withColumn("_complete", complete).withColumn("_mean", F.when(F.col("_complete"), mean))
    out = out.select(
        "_row.*",
        F.when(F.col("_complete"), total.cast("bigint")).alias("_win_n"),
        F.col("_mean").alias("rescaled_mean_pr"),
        F.when(F.col("_complete") & F.lit(w > 1), F.sqrt(F.greatest(m2, F.lit(0.0)) / F.lit(float(max(w - 1, 1))))).alias(
            "rescaled_std_pr"
        ),
        F.when(F.col("_complete"), lo == hi).alias("_flat"),
    )
    return out


def rolling_zscore(stats: DataFrame, value_col: str) -> DataFrame:
    """Keep rows with a complete, varied window and add ``rescaled_pr``."""
    kept = stats.where(
        F.col("_win_n").isNotNull() & (~F.col("_flat")) & F.col("rescaled_std_pr").isNotNull()
    )
    z = F.try_divide(F.col(value_col) - F.col("rescaled_mean_pr"), F.col("rescaled_std_pr"))
    kept = kept.withColumn("rescaled_pr", F.when(~F.isnan(z), z))
    return kept.where(F.col("rescaled_pr").isNotNull())


def zero_one_scale(df: DataFrame, col: str = "rescaled_pr", out: str = "nn_rescaled_pr") -> DataFrame:
    """Min-max scale ``col`` to 0..1 over all rows, plus 1e-13 (constant input gives 1e-13)."""
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    scaled = F.coalesce(
        F.try_divide(F.col(col) - F.col("_lo"), F.col("_hi") - F.col("_lo")), F.lit(0.0)
    ) + F.lit(NN_OFFSET)
    # The bounds table has exactly one row.
    return df.crossJoin(F.broadcast(bounds)).withColumn(out, scaled).drop("_lo", "_hi")


@dataclass
class Normalised:
    """Result of :func:`time_normalise` and the window size it used."""

    table: DataFrame
    window: int


def time_normalise(
    df: DataFrame,
    field: str = "pagerank",
    date_col: str = "publication_date",
    aggregation: str = "quarter",
    out_degree: str = "out_degree",
    filter_out_degree: bool = False,
    id_col: str = "id",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> Normalised:
    """Rolling z-score of ``field`` against date-ordered neighbours, scaled to 0..1.

    Output: the input columns, the period key, ``rescaled_pr``,
    ``rescaled_mean_pr``, ``rescaled_std_pr`` and ``nn_rescaled_pr``, only
    for rows with a complete and varied window, in date order.
    """
    check_period(aggregation)
    if filter_out_degree:
        df = df.where(F.col(out_degree) > 0)
    keyed = add_period(df, aggregation, date_col) if aggregation != "year" or "year" not in df.columns else df
    keyed = cut_lineage(keyed)
    w = max_period_size(keyed, aggregation, date_col)
    columns = keyed.columns
    if w == 0:
        empty = keyed.limit(0).select(
            *columns,
            *[F.lit(None).cast("double").alias(c) for c in ("rescaled_pr", "rescaled_mean_pr", "rescaled_std_pr", "nn_rescaled_pr")],
        )
        return Normalised(empty, 0)
    positioned = chronological_positions(keyed, date_col, id_col, name="_position")
    stats = rolling_stats(positioned, field, w, position_col="_position", block_rows=block_rows)
    # The bounds of the scale and the final sort read the scores again.
    z = cut_lineage(rolling_zscore(stats, field))
    scaled = zero_one_scale(z)
    table = scaled.orderBy("_position").select(
        *columns, "rescaled_pr", "rescaled_mean_pr", "rescaled_std_pr", "nn_rescaled_pr"
    )
    return Normalised(table, w)
