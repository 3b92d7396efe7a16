"""Mixing document sources to target weights by weighted fair queueing.

Each source plays its shuffled documents one after another, again from the
start when it is asked for more than it has. A document's virtual finish
time is the number of words its source has played by then, divided by the
source's target. Taking documents in order of finish time until the budget
is used gives each source its share at every moment of the mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citegraph.llm.running_totals import running_total, unit_hash
from citegraph.llm.storage import stored
from citegraph.llm.texts import WORD_PATTERN


def source_targets(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: ``source, source_no, source_size, target``.

    Sources in code-point order, null last, take ``weights`` in turn and
    share the size of the whole corpus by them. No target passes
    ``max_repeats`` times its source's size; what is above is shared again
    by weight among the others until none is above. That final state has one
    level ``target / weight`` for all sources below their limit, found here
    by going through the sources in order of the level at which they fill up.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("source_no", F.row_number().over(in_order)).withColumn(
        "weight", F.get(listed, (F.col("source_no") - 1) % len(weights))
    )
    everything = Window.partitionBy()
    filling = Window.orderBy("fills_at", "source_no")
    filled = sources.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    filled = filled.withColumn("fills_at", F.col("limit") / F.col("weight"))
    filled = filled.withColumn(
        "level",
        (
            F.sum("source_size").over(everything)
            - F.coalesce(
                F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
            )
        )
        / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    )
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    return filled.select(
        "source",
        "source_no",
        "source_size",
        F.least("limit", F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    max_repeats: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, repeats, taken``, one row
    per input row: its words, its source's words and target, the number of
    times it is taken (0 to ``max_repeats``) and the words taken. Documents
    are taken whole, so a source's total misses its target by about one
    document. Null and blank texts have size 0 and are never taken. The same
    input and seed give the same mix; equal rows may trade places. An empty
    table gives an empty result.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    count = sized.count()
    targets = stored(source_targets(sized, weights, max_repeats), "targets")
    ranked = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
        .drop("source")
        .withColumn("_place", unit_hash(F.lit(seed), "doc_id", "size"))
    )
    played = stored(
        running_total(ranked, "source_no", "_place", ["doc_id", "size"], "size", "_played", count)
        .withColumn("_row", F.monotonically_increasing_id()),
        "played",
    )
    rounds = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    turns = (
        played.where("size > 0 AND target > 0")
        .withColumn("_round", F.explode(F.sequence(F.lit(0), F.least(rounds, F.lit(max_repeats)) - 1)))
        .withColumn(
            "_finish", (F.col("_round") * F.col("source_size") + F.col("_played")) / F.col("target")
        )
    )
    # A source much larger than its target goes on long after time 1, when every target is met. Later times
    # count by their logarithm, so that its documents spread over the slices of the queue too.
    longest = targets.where("target > 0").agg(F.max(F.col("source_size") / F.col("target"))).first()[0] or 0.0
    time = F.when(F.col("_finish") <= 1, F.col("_finish")).otherwise(F.log("_finish") + 1)
    queue = running_total(
        turns.withColumn("_all", F.lit(0)).withColumn("_time", time),
        "_all", "_time", ["_finish", "source_no", "_round", "doc_id", "_row"], "size", "_total",
        count=count * 2, span=1 + math.log(max(2.0, longest)),
    )
    budget = targets.agg(F.sum("target").alias("_budget"))
    taken = (
        queue.join(F.broadcast(budget))
        .where(F.col("_total") <= F.col("_budget") + 0.5)
        .groupBy("_row")
        .agg(F.count(F.lit(1)).alias("repeats"))
    )
    return played.join(taken, "_row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("repeats", F.lit(0)).cast("int").alias("repeats"),
        (F.coalesce("repeats", F.lit(0)) * F.col("size")).alias("taken"),
    )
