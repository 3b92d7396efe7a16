"""Streaming ingestion: equal to the batch results, across a stop and restart."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from citegraph.config import RankConfig
from citegraph.operators.graph import vertex_degrees
from citegraph.operators.prepare import dated_articles, prepare_graph
from citegraph.streaming import ingest

PUBS = [
    ("pub.1", "2000", "article"),
    ("pub.2", "2000-06", "article"),
    ("pub.3", "2001-03-15", "article"),
    ("pub.4", "2001-03-15", "article"),
    ("pub.5", None, "article"),
]
CITS = [
    ("pub.2", "pub.1", "2025-01-02 10:00:00"),
    ("pub.3", "pub.1", "2025-01-02 11:00:00"),
    ("pub.3", "pub.1", "2025-01-02 11:00:00"),
    ("pub.3", "pub.2", "2025-01-03 09:00:00"),
    ("pub.4", "pub.3", "2025-01-03 09:30:00"),
    ("pub.4", "pub.2", "2025-01-01 23:59:59"),
    ("pub.5", " pub.1", "2025-01-03 12:00:00"),
    (None, "", "2025-01-03 12:00:00"),
]
CIT_SCHEMA = "pub_id string, cited_id string, loaded_at timestamp"


def cit_frame(spark, rows):
    return spark.createDataFrame(
        [(a, b, datetime.fromisoformat(c).replace(tzinfo=timezone.utc)) for a, b, c in rows], CIT_SCHEMA
    )


def write_batches(spark, folder, batches, start=0):
    for i, rows in enumerate(batches, start=start):
        cit_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"load-{i}"))


@pytest.fixture()
def setup(spark, scratch):
    pubs = spark.createDataFrame(PUBS, "id string, publication_date string, publication_type string")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    return pubs, incoming, scratch


def test_stream_prune_survives_restart(spark, setup):
    pubs, incoming, scratch = setup
    articles = dated_articles(pubs, RankConfig())
    schema = cit_frame(spark, CITS[:1]).schema
    out, ck = os.path.join(scratch, "edges"), os.path.join(scratch, "ck")
    source = ingest.StreamSource(incoming + "/*", None)
    write_batches(spark, incoming, [CITS[:3]])
    ingest.prune_citations_stream(spark, source, schema, articles, out, ck).awaitTermination()
    write_batches(spark, incoming, [CITS[3:]], start=1)
    ingest.prune_citations_stream(spark, source, schema, articles, out, ck).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    batch = sorted(tuple(r) for r in prepare_graph(pubs, cit_frame(spark, CITS)).edges.collect())
    assert got == batch


def test_stream_degrees_and_load_counts(spark, setup):
    pubs, incoming, scratch = setup
    articles = dated_articles(pubs, RankConfig())
    schema = cit_frame(spark, CITS[:1]).schema
    write_batches(spark, incoming, [CITS[:4], CITS[4:]])
    source = ingest.StreamSource(incoming + "/*", None)
    out, ck = os.path.join(scratch, "deg"), os.path.join(scratch, "ck-deg")
    ingest.vertex_degrees_stream(spark, source, schema, articles, out, ck).awaitTermination()
    got = sorted(tuple(r) for r in ingest.latest_rows(spark, out, "id", ["in_degree", "out_degree"]).collect())
    batch = sorted(tuple(r) for r in vertex_degrees(prepare_graph(pubs, cit_frame(spark, CITS)).edges).collect())
    assert got == batch
    out2, ck2 = os.path.join(scratch, "days"), os.path.join(scratch, "ck-days")
    ingest.citation_load_counts_stream(spark, source, schema, out2, ck2).awaitTermination()
    days = {str(r["load_day"]): (r["n_rows"], r["null_refs"], r["blank_refs"]) for r in ingest.latest_rows(spark, out2, "load_day", ["n_rows", "null_refs", "blank_refs"]).collect()}
    # The late row of 1 January (arriving in the second file) still counts.
    assert days == {"2025-01-01": (1, 0, 0), "2025-01-02": (3, 0, 0), "2025-01-03": (4, 1, 2)}


def test_stream_fails_on_non_integer_id(spark, setup):
    _, incoming, scratch = setup
    pubs = spark.createDataFrame(PUBS + [("pub.x", "2002", "article")], "id string, publication_date string, publication_type string")
    articles = dated_articles(pubs, RankConfig())
    write_batches(spark, incoming, [[("pub.x", "pub.1", "2025-01-02 10:00:00")]])
    schema = cit_frame(spark, CITS[:1]).schema
    q = ingest.prune_citations_stream(
        spark, ingest.StreamSource(incoming + "/*", None), schema, articles, os.path.join(scratch, "o"), os.path.join(scratch, "c")
    )
    with pytest.raises(Exception):
        q.awaitTermination()


def test_stream_validation_splits_rows(spark, setup, scratch):
    _, incoming, _ = setup
    rows = [("pub.1", "2000", "article"), ("PUB.2", None, " Article"), ("pub.3", "2003-02-30", "article")]
    df = spark.createDataFrame(rows, "id string, publication_date string, publication_type string")
    df.coalesce(1).write.parquet(os.path.join(incoming, "p0"))
    q = ingest.validate_publications_stream(
        spark,
        ingest.StreamSource(incoming + "/*", None),
        df.schema,
        os.path.join(scratch, "q"),
        os.path.join(scratch, "ok"),
        os.path.join(scratch, "ck"),
    )
    q.awaitTermination()
    bad = {r["id"]: list(r["issues"]) for r in spark.read.parquet(os.path.join(scratch, "q")).collect()}
    assert bad == {"PUB.2": ["bad_id", "no_date", "type_variant"], "pub.3": ["no_min_date", "unreadable_date"]}
    assert [r["id"] for r in spark.read.parquet(os.path.join(scratch, "ok")).collect()] == ["pub.1"]
