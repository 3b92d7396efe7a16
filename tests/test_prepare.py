"""Preparation of a hand-sized citation graph: every way an edge is kept or pruned."""

from __future__ import annotations

import hashlib
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from citegraph.config import RankConfig
from citegraph.functions.dates import date_form, filled_date, min_date, parse_cutoff, parse_filled_date
from citegraph.functions.ids import numeric_id
from citegraph.operators.prepare import prepare_graph
from citegraph.operators.quality import citation_prune_reasons
from citegraph.plans.ranking import RankingJob

PUBS = [
    ("pub.1", "2000", "article"),
    ("pub.2", "2000-06", "article"),
    ("pub.3", "2001-03-15", "article"),
    ("pub.4", "2001-03-15", "article"),
    ("pub.5", "2002-02-30", "article"),
    ("pub.6", "2002-01-10", "preprint"),
    ("pub.7", None, "article"),
    ("pub.8", "2003-04-05 00:00:00", "article"),
    ("pub.9", "2004-01-01", "article"),
]
KEPT = [(2, 1), (3, 1), (3, 1), (3, 2), (4, 2), (8, 3)]
DROPPED = [(4, 3), (1, 3), (3, 3), (5, 1), (7, 1), (6, 1), (3, 99), (3, None)]


def tables(spark, extra_pubs=()):
    pubs = spark.createDataFrame(
        list(PUBS) + list(extra_pubs), "id string, publication_date string, publication_type string"
    )
    rows = [(f"pub.{a}", None if b is None else f"pub.{b}") for a, b in KEPT + DROPPED]
    cits = spark.createDataFrame(rows, "pub_id string, cited_id string")
    return pubs, cits


def test_edges_keep_only_dated_backward_article_citations(spark):
    pubs, cits = tables(spark)
    graph = prepare_graph(pubs, cits)
    assert sorted(tuple(r) for r in graph.edges.collect()) == sorted(KEPT)
    prepared = {r["id"]: r for r in graph.publications.collect()}
    assert set(prepared) == {1, 2, 3, 4, 9}
    assert prepared[3]["publication_date"] == date(2001, 3, 15)
    assert prepared[1]["_min_date"] == date(2000, 1, 1)
    assert prepared[2]["_min_date"] == date(2000, 6, 1)
    assert prepared[2]["publication_date"].month == 6


def test_cutoff_applies_to_earliest_date_strictly(spark):
    pubs, cits = tables(spark)
    graph = prepare_graph(pubs, cits, RankConfig(date_cutoff="2001-03-15"))
    assert [tuple(r) for r in graph.edges.collect()] == [(2, 1)]
    for bad in ("2001-3-15", "2001-02-30", "15.03.2001", "0000-01-01"):
        with pytest.raises(ValueError):
            parse_cutoff(bad)
        with pytest.raises(ValueError):
            RankConfig(date_cutoff=bad)


def test_non_integer_article_id_fails_the_job(spark):
    pubs, cits = tables(spark, extra_pubs=[("pub.x", "2001-01-01", "article")])
    with pytest.raises(Exception, match="not an integer"):
        prepare_graph(pubs, cits).publications.collect()


def test_ranked_result_of_hand_graph(spark):
    pubs, cits = tables(spark)
    job = RankingJob(pubs, cits)
    metrics = {r["id"]: r for r in job.metrics.table.collect()}
    expected = {1: (Fraction(19, 61), 3, 0), 2: (Fraction(14, 61), 2, 1), 3: (Fraction(12, 61), 1, 3), 4: (Fraction(8, 61), 0, 1), 8: (Fraction(8, 61), 0, 1)}
    assert set(metrics) == set(expected)
    for k, (pr, i, o) in expected.items():
        assert metrics[k]["pagerank"] == pytest.approx(float(pr), abs=1e-12)
        assert (metrics[k]["in_degree"], metrics[k]["out_degree"]) == (i, o)
    assert sorted(r["id"] for r in job.ranked.collect()) == [1, 2, 3, 4]


def test_prune_reasons_explain_every_row(spark):
    pubs, cits = tables(spark)
    info = pubs.where(F.col("publication_type") == "article").select(
        "id", "publication_date", min_date("publication_date").alias("_min_date")
    )
    got = [(r["pub_id"], r["cited_id"], r["reason"], r["edges"]) for r in citation_prune_reasons(cits, info).collect()]
    by_pair = {}
    for a, b, reason, edges in got:
        by_pair.setdefault((a, b), set()).add((reason, edges))
    assert by_pair[("pub.3", "pub.1")] == {("kept", 1)}
    assert by_pair[("pub.4", "pub.3")] == {("not_earlier", 0)}
    assert by_pair[("pub.1", "pub.3")] == {("not_earlier", 0)}
    assert by_pair[("pub.3", "pub.3")] == {("self", 0)}
    assert by_pair[("pub.5", "pub.1")] == {("undated_citing", 0)}
    assert by_pair[("pub.7", "pub.1")] == {("undated_citing", 0)}
    assert by_pair[("pub.6", "pub.1")] == {("unknown_citing", 0)}
    assert by_pair[("pub.3", "pub.99")] == {("unknown_cited", 0)}
    assert by_pair[("pub.3", None)] == {("null_end", 0)}
    assert sum(e for *_, e in got) == len(KEPT)


def test_repeated_article_rows_multiply_edges(spark):
    pubs, cits = tables(spark, extra_pubs=[("pub.1", "2000", "article"), ("pub.3", "2001-03", "article")])
    graph = prepare_graph(pubs, cits)
    edges = sorted(tuple(r) for r in graph.edges.collect())
    # A copy of pub.1 doubles edges into 1. pub.3's coarser second version
    # (2001-03-01) multiplies its edges, and its self citation now yields the
    # pair (citing 2001-03-15, cited 2001-03-01): a self-loop.
    assert edges.count((2, 1)) == 2
    assert edges.count((3, 1)) == 2 * 2 * 2
    assert edges.count((3, 3)) == 1


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2000", date(2000, 1, 1)),
        ("2000-06", date(2000, 6, 1)),
        ("2011-02-24 00:00:00", date(2011, 2, 24)),
        ("2011/02/24", date(2011, 2, 24)),
        ("2011-2-4", None),
        ("0000", None),
        ("2003-13-01", None),
        ("n.d.", None),
        ("", None),
        (" 2003", None),
        (None, None),
    ],
)
def test_min_date_rule(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(min_date("s").alias("d")).first()["d"]
    assert got == expected


def test_filled_dates_are_seeded_and_strictly_parsed(spark):
    rows = spark.createDataFrame(
        [("pub.1", "2000"), ("pub.1", "2000-06"), ("pub.1", "2003-4-7"), ("pub.1", "n.d."), ("pub.1", "2003-04-07T00:00:00Z"), ("pub.1", "0000")],
        "id string, d string",
    ).select(filled_date("id", "d").alias("f"), parse_filled_date(filled_date("id", "d")).alias("p")).collect()
    h = int(hashlib.md5(b"42:pub.1").hexdigest()[:8], 16)
    mm, dd = 1 + h % 12, 1 + (h // 12) % 28
    assert rows[0]["f"] == f"2000-{mm:02d}-{dd:02d}"
    assert rows[1]["f"] == f"2000-06-{dd:02d}"
    assert rows[2]["f"] == "2003-4-7" and rows[2]["p"] == date(2003, 4, 7)
    assert rows[3]["f"] == f"n.d.-{mm:02d}-{dd:02d}" and rows[3]["p"] is None
    assert rows[4]["p"] is None
    assert rows[5]["p"] is None


def test_ids_and_dates_with_a_line_break_are_not_read(spark):
    df = spark.createDataFrame([("pub.12\n", "2001\n"), ("pub.12", "2001")], "i string, d string")
    assert [tuple(r) for r in df.select(numeric_id("i"), date_form("d")).collect()] == [(None, "other"), (12, "year")]
