"""Quality reports on small tables with known answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from citegraph.config import RankConfig
from citegraph.operators.prepare import dated_articles
from citegraph.operators.quality import citation_prune_reasons, duplicate_publications


def test_copies_agree_only_when_every_column_does(spark):
    """Rows made up for the test: equal copies, copies with nulls, and copies that differ in one list."""
    rows = [
        ("a", "2001", None, ["x"]), ("a", "2001", None, ["x"]),
        ("b", "2001", 1, ["x"]), ("b", "2001", 1, ["x", None]),
        ("c", "2001", 1, []), ("c", None, 1, []),
        ("d", "2001", 1, []),
    ]
    table = spark.createDataFrame(rows, "id string, publication_date string, updated_at long, authors array<string>")
    found = {r["id"]: (r["n_rows"], r["n_dates"], r["identical"]) for r in duplicate_publications(table).collect()}
    assert found == {"a": (2, 1, True), "b": (2, 1, False), "c": (2, 1, False)}


def test_a_hot_cited_id_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",  # so small a table would end in one task
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    pubs = spark.range(2000).select(
        F.concat(F.lit("pub."), "id").alias("id"), F.lit("2001").alias("publication_date"), F.lit("article").alias("publication_type")
    )
    cited = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 2000)
    cites = spark.range(0, 60_000, 1, 8).select(
        F.concat(F.lit("pub."), F.col("id") % 1999).alias("pub_id"), F.concat(F.lit("pub."), cited).alias("cited_id")
    )
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = citation_prune_reasons(cites, dated_articles(pubs, RankConfig()))
        assert len(found.collect()) == 60_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
