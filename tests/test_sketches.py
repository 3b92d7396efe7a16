"""Approximate reports checked against exact computations on the samples."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from pyspark.sql import functions as F

from citegraph.operators import sketches as S
from citegraph.plans import reports


def test_heavy_hitters_are_exact_above_the_share(spark):
    # One hot key with 30% of rows, two at about 1.5%, many rare keys, and nulls.
    values = ["hot"] * 3000 + ["warm1"] * 150 + ["warm2"] * 160 + [f"k{i % 4000}" for i in range(6590)] + [None] * 100
    df = spark.createDataFrame([(v,) for v in values], "cited_id string")
    got = {r["cited_id"]: r["n_rows"] for r in S.heavy_hitters(df, "cited_id", share=0.01).collect()}
    counts = Counter(v for v in values if v is not None)
    expected = {k: n for k, n in counts.items() if n >= 0.01 * len(values)}
    assert got == expected


def test_heavy_cited_on_sample(spark, small_dir):
    cits = spark.read.parquet(f"{small_dir}/citations.parquet").collect()
    counts = Counter(r["cited_id"] for r in cits if r["cited_id"] is not None)
    n = len(cits)
    got = {r["cited_id"]: r["n_rows"] for r in reports.approx_heavy_cited(spark, small_dir).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
    for k in got:
        assert counts[k] >= 0.009 * n


def test_vertex_count_estimate_within_two_percent(spark, odd_dir):
    exact = reports.graph_vertices(spark, odd_dir).count()
    est = reports.approx_vertex_count(spark, odd_dir).first()["vertices"]
    assert abs(est - exact) <= 0.02 * exact


def test_quarter_quantiles_have_ranks_within_one_percent(spark, small_dir):
    full = reports.rank_and_normalise_full(spark, small_dir).select("quarter", "rescaled_pr").collect()
    by_q: dict[str, list[float]] = {}
    for r in full:
        by_q.setdefault(r["quarter"], []).append(r["rescaled_pr"])
    got = {r["quarter"]: r for r in reports.approx_quarter_quantiles(spark, small_dir).collect()}
    assert set(got) == set(by_q)
    for q, vals in by_q.items():
        vals.sort()
        n = len(vals)
        tol = math.ceil(0.01 * n)
        for f, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            target = math.ceil(f * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[q][col]]
            assert ranks, (q, col)
            assert min(abs(r - target) for r in ranks) <= tol, (q, col)


@pytest.mark.parametrize("period", ["minimum_valid", "week", ""])
def test_unknown_period_is_refused(spark, period):
    from citegraph.operators.normalise import max_period_size

    df = spark.createDataFrame([("2020-01-01",)], "d string").selectExpr("to_date(d) AS publication_date")
    with pytest.raises(ValueError):
        max_period_size(df, period)


def test_heavy_hitters_has_no_cap_on_values(spark):
    rows = spark.range(300 * 20).select(F.concat(F.lit("v"), F.col("id") % 300).alias("c"))
    found = S.heavy_hitters(rows, "c", share=0.003)
    assert found.count() == 300 and {r["n_rows"] for r in found.collect()} == {20}
    with pytest.raises(ValueError):
        S.heavy_hitters(rows, "c", share=1e-7)
