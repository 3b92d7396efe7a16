"""Co-citation, disruption and rank correlation against brute force on small random graphs."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from citegraph.operators.positions import rank_correlation
from citegraph.plans import reports


@pytest.fixture(scope="module")
def pairs():
    """A graph with hot ids, repeated edges, cycles and edges from an id to itself."""
    rng = random.Random(2)
    made = [(rng.randrange(90), min(rng.randrange(90), rng.randrange(90))) for _ in range(500)]
    return [*made, *made[:50], *((i, 0) for i in range(1, 60)), (0, 0), (5, 5), (70, 70)]


def test_rank_correlation(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(12), rng.random(), 1) for _ in range(400)]
    rows += [(a, a * 0.5, 1) for a, *_ in rows]
    df, want = spark.createDataFrame(rows, "a long, b double, c int"), pd.DataFrame(rows, columns=["a", "b", "c"])
    assert rank_correlation(df, "a", "b") == pytest.approx(want["a"].rank().corr(want["b"].rank()))
    assert rank_correlation(df, "a", "c") is None and rank_correlation(df.limit(0), "a", "b") is None


def test_backtest_uses_scores_of_the_cutoff(spark, small_dir):
    found = {r["score"]: r for r in reports.ranking_backtest(spark, small_dir).collect()}
    assert set(found) == {"in_degree", "pagerank", "rescaled_pr"}
    early = reports.RankingJob.from_dir(spark, small_dir, reports.DEFAULT.with_(date_cutoff="2015-01-01")).clean_result.toPandas()
    now = reports.vertex_degrees(spark, small_dir).toPandas().set_index("id")["in_degree"]
    later = early["id"].map(now) - early["in_degree"]
    assert (later >= 0).all()
    for score, row in found.items():
        assert row["articles"] == len(early)
        assert row["rank_correlation"] == pytest.approx(early[score].rank().corr(later.rank()), abs=1e-9)
