"""Sharding by weighted rendezvous hashing of record keys.

Every shard draws a number for every key; the best draw wins. A draw
depends on the key and the shard alone, so one more shard takes records
only into itself, and no other record moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citegraph.llm.running_totals import running_total, unit_hash
from citegraph.llm.storage import stored


def _winner(key: str, weights: Sequence[float]) -> Column:
    """The shard with the least exponential waiting time, whose rate is its weight."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = [
        F.struct(
            (-F.log(unit_hash(F.lit(shard), F.col(key)) + F.lit(2.0**-54)) / F.lit(float(w))).alias("wait"),
            F.lit(shard).alias("shard"),
        )
        for shard, w in enumerate(weights)
    ]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(
    rows: DataFrame, key: str, weights: Sequence[float], next_weight: float | None = None
) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` (place in the shard, gapless from 0) and ``grown_shard``.

    ``weights`` holds one relative weight per shard. ``grown_shard`` is the
    shard after one more of weight ``next_weight`` (the first one's, if not
    given) is added. Rows with equal keys, null included, share a shard.
    Columns of those three names are replaced. An empty table stays empty.
    Rows are read twice: select the needed columns first.
    """
    grown = [*weights, weights[0] if next_weight is None else next_weight]
    kept = [c for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    placed = stored(
        rows.select(
            *kept,
            _winner(key, weights).alias("shard"),
            _winner(key, grown).alias("grown_shard"),
            unit_hash(F.lit("slot"), *kept).alias("_place"),
            F.lit(1).cast("long").alias("_one"),
        ),
        "shards",
    )
    numbered = running_total(
        placed, "shard", "_place", [key], "_one", "slot", count=placed.count()
    )
    return numbered.select(*kept, "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")
