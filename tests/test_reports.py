"""Reports on a small graph worked out by hand."""

from __future__ import annotations

import pytest

from citegraph.plans import reports


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Five dated articles and their citations; the comments count the edges they leave."""
    path = str(tmp_path_factory.mktemp("tables"))
    publications = [
        ("pub.1", "2000", "article"),
        ("pub.2", "2005-06", "article"),
        ("pub.3", "2005-06-15", "article"),
        ("pub.4", "2010-02-30", "article"),  # no such day, so undated
        ("pub.5", "2020-01-01", "article"),
        ("pub.6", "n.d.", "article"),
        ("pub.7", None, "chapter"),
        ("pub.8", "1999", "chapter"),
    ]
    citations = [
        ("pub.2", "pub.1"),  # 5 years
        ("pub.3", "pub.1"),  # 5 years
        ("pub.3", "pub.2"),  # 0 years: 1 June before 15 June
        ("pub.5", "pub.1"),  # 20 years
        ("pub.5", "pub.1"),  # 20 years, once more
        ("pub.5", "pub.3"),  # 15 years
        ("pub.1", "pub.5"),  # forward in time: no edge
        ("pub.5", "pub.8"),  # not an article: no edge
        ("pub.5", "pub.6"),  # undated: no edge
        ("pub.5", None),
    ]
    spark.createDataFrame(publications, "id string, publication_date string, publication_type string").write.parquet(
        f"{path}/publications.parquet"
    )
    spark.createDataFrame(citations, "pub_id string, cited_id string").write.parquet(f"{path}/citations.parquet")
    return path


def _rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_most_cited_and_in_degrees(spark, folder):
    assert _rows(reports.most_cited(spark, folder)) == {(1, 1, 4), (2, 2, 1), (3, 3, 1), (4, 5, 0)}
    assert _rows(reports.most_cited(spark, folder, top=2)) == {(1, 1, 4), (2, 2, 1)}
    assert _rows(reports.in_degree_distribution(spark, folder)) == {(4, 1), (1, 2), (0, 1)}


def test_citation_lags(spark, folder):
    assert _rows(reports.citation_lag_profile(spark, folder)) == {(0, 1), (5, 2), (15, 1), (20, 2)}


def test_rounds_to_convergence(spark, folder):
    links = {2: {1: 1.0}, 3: {1: 0.5, 2: 0.5}, 5: {1: 2 / 3, 3: 1 / 3}}
    ranks, rounds, change = dict.fromkeys((1, 2, 3, 5), 0.25), 0, 1.0
    while change >= 1e-13:
        new = {v: 0.125 + 0.5 * ranks[1] / 4 for v in ranks}  # article 1 cites nothing
        for u, shares in links.items():
            for v, share in shares.items():
                new[v] += 0.5 * ranks[u] * share
        change, ranks, rounds = sum(abs(new[v] - ranks[v]) for v in ranks), new, rounds + 1
    [found] = reports.pagerank_convergence(spark, folder).collect()
    assert found["iterations"] == rounds and found["last_change"] == pytest.approx(change, abs=1e-15)
    for report in (reports.pagerank, reports.graph_metrics):
        scores = {r["id"]: r["pagerank"] for r in report(spark, folder).collect()}
        assert scores == pytest.approx(ranks, abs=1e-12)


def test_date_precision(spark, folder):
    assert _rows(reports.date_precision_profile(spark, folder)) == {
        ("article", "year", 1, 1, 1),
        ("article", "month", 1, 1, 1),
        ("article", "day", 3, 2, 2),
        ("article", "other", 1, 0, 0),
        ("chapter", "null", 1, 0, 0),
        ("chapter", "year", 1, 1, 1),
    }
