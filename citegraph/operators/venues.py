"""How journals share in the top of a ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.operators.positions import global_positions
from citegraph.session import cut_lineage


def latest_venues(articles: DataFrame) -> DataFrame:
    """``id, venue`` of each article's latest record; of equally late ones, the first venue by name, null last."""
    order = F.struct(F.col("venue").isNull().alias("missing"), "venue")
    by_time = articles.groupBy("id", "updated_at").agg(F.min(order).alias("v"))
    return by_time.groupBy("id").agg(F.max_by("v", "updated_at").alias("v")).select("id", "v.venue")


def venue_top_shares(scores: DataFrame, venues: DataFrame, score: str = "rescaled_pr", tenth: int = 10) -> DataFrame:
    """``venue, articles, top_articles, top_share``: each venue's articles, and those among the best tenth of all.

    ``scores`` may hold an id several times; its best score counts. Ties go
    to the smaller id. Ids without a venue form one row.
    """
    best = cut_lineage(scores.groupBy("id").agg(F.max(score).alias("score")))
    top = -(-best.count() // tenth)
    placed = global_positions(best, [F.desc("score"), F.asc("id")], name="place")
    return (
        placed.join(venues, "id", "left")
        .groupBy("venue")
        .agg(F.count(F.lit(1)).alias("articles"), F.count_if(F.col("place") < top).alias("top_articles"))
        .withColumn("top_share", F.col("top_articles") / F.col("articles"))
    )
