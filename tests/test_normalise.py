"""Rolling statistics, z-scores and scaling: hand cases and brute force."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from citegraph.operators.normalise import (
    NN_OFFSET,
    max_period_size,
    rolling_stats,
    rolling_zscore,
    time_normalise,
    zero_one_scale,
)
from citegraph.operators.positions import chronological_positions, global_positions


def positioned(spark, values):
    return spark.createDataFrame(
        [(i, i, v) for i, v in enumerate(values)], "position bigint, id bigint, x double"
    )


def stats_by_position(spark, values, w, block_rows=1 << 21):
    out = rolling_stats(positioned(spark, values), "x", w, block_rows=block_rows)
    return {r["position"]: r for r in out.collect()}


HAND = [1.0, 3.0, 2.0, 6.0, 4.0, 9.0]


def test_odd_window_hand_case(spark):
    rows = stats_by_position(spark, HAND, 3)
    expected = {1: (2.0, 1.0), 2: (3.666667, 2.081666), 3: (4.0, 2.0), 4: (6.333333, 2.516611)}
    for p, (mean, std) in expected.items():
        assert rows[p]["rescaled_mean_pr"] == pytest.approx(mean, abs=1e-6)
        assert rows[p]["rescaled_std_pr"] == pytest.approx(std, abs=1e-6)
    assert rows[0]["rescaled_mean_pr"] is None and rows[5]["rescaled_std_pr"] is None


def test_even_window_takes_extra_row_from_the_past(spark):
    rows = stats_by_position(spark, HAND, 4)
    expected = {2: (3.0, 2.160247), 3: (3.75, 1.707825), 4: (5.25, 2.986079)}
    for p, (mean, std) in expected.items():
        assert rows[p]["rescaled_mean_pr"] == pytest.approx(mean, abs=1e-6)
        assert rows[p]["rescaled_std_pr"] == pytest.approx(std, abs=1e-6)
    for p in (0, 1, 5):
        assert rows[p]["rescaled_mean_pr"] is None


def zscores(spark, values, w, block_rows=1 << 21):
    stats = rolling_stats(positioned(spark, values), "x", w, block_rows=block_rows)
    scaled = zero_one_scale(rolling_zscore(stats, "x"))
    return {r["position"]: (r["rescaled_pr"], r["nn_rescaled_pr"]) for r in scaled.collect()}


def test_zscores_and_scaling_hand_case(spark):
    got = zscores(spark, HAND, 3)
    expected = {1: (1.0, 1.0), 2: (-0.800641, 0.065657), 3: (1.0, 1.0), 4: (-0.927173, 0.0)}
    assert set(got) == set(expected)
    for p, (z, nn) in expected.items():
        assert got[p][0] == pytest.approx(z, abs=1e-6)
        assert got[p][1] - NN_OFFSET == pytest.approx(nn, abs=1e-6)
    low = min(got.values())
    assert low[1] == NN_OFFSET
    got4 = zscores(spark, HAND, 4)
    assert got4[3][0] == pytest.approx(1.317465, abs=1e-6)
    assert got4[4][1] - NN_OFFSET == pytest.approx(0.024883, abs=1e-6)


def test_flat_and_degenerate_windows(spark):
    assert zscores(spark, [5.0] * 6, 3) == {}
    assert zscores(spark, HAND, 1) == {}
    one = zscores(spark, HAND, 6)
    assert len(one) == 1 and list(one.values())[0][1] == NN_OFFSET
    # A null value nulls every window that contains it.
    rows = stats_by_position(spark, [1.0, 2.0, None, 4.0, 5.0, 7.0, 8.0], 3)
    assert [p for p, r in rows.items() if r["rescaled_mean_pr"] is not None] == [4, 5]


def brute(values, w):
    n, h = len(values), w // 2
    out = {}
    for p in range(n):
        a, e = p - h, p - h + w - 1
        if a < 0 or e >= n:
            out[p] = None
            continue
        win = values[a : e + 1]
        if any(v is None for v in win):
            out[p] = None
            continue
        std = statistics.stdev(win) if w > 1 else None
        out[p] = (statistics.fmean(win), std, min(win) == max(win))
    return out


@pytest.mark.parametrize("w,block_rows", [(2, 1000), (7, 1000), (7, 2), (7, 3), (16, 5), (33, 4), (80, 1), (90, 7), (120, 120)])
def test_block_method_matches_brute_force(spark, w, block_rows):
    rnd = random.Random(w * 31 + block_rows)
    values = [rnd.choice([0.25, 0.5, rnd.random()]) for _ in range(120)]
    values[17] = None
    values[60:70] = [0.125] * 10
    rows = stats_by_position(spark, values, w, block_rows=block_rows)
    expected = brute(values, w)
    assert set(rows) == set(expected)
    for p, exp in expected.items():
        r = rows[p]
        if exp is None:
            assert r["rescaled_mean_pr"] is None
            continue
        assert r["rescaled_mean_pr"] == pytest.approx(exp[0], rel=1e-12, abs=1e-12)
        if exp[1] is None:
            assert r["rescaled_std_pr"] is None
        else:
            assert r["rescaled_std_pr"] == pytest.approx(exp[1], rel=1e-9, abs=1e-12)
        assert r["_flat"] == exp[2]


def test_positions_are_a_gapless_global_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randrange(5), rnd.randrange(3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "d int, id int")
    got = global_positions(df, ["d", "id"], partitions=7).collect()
    assert sorted(r["position"] for r in got) == list(range(300))
    ordered = sorted(got, key=lambda r: r["position"])
    keys = [(r["d"], r["id"]) for r in ordered]
    assert keys == sorted(keys)
    desc = global_positions(df, [F.col("d").desc()], start=1, partitions=3).collect()
    assert sorted(r["position"] for r in desc) == list(range(1, 301))
    assert max(desc, key=lambda r: r["position"])["d"] == min(r[0] for r in rows)


def test_time_normalise_window_from_busiest_quarter(spark):
    rows = [
        (1, 0.1, "2020-01-05"),
        (2, 0.3, "2020-02-05"),
        (3, 0.2, "2020-04-05"),
        (4, 0.6, "2020-07-05"),
        (5, 0.4, "2020-07-06"),
        (6, 0.9, "2020-10-05"),
    ]
    df = spark.createDataFrame(rows, "id bigint, pagerank double, d string").select(
        "id", "pagerank", F.to_date("d").alias("publication_date"), F.lit(1).alias("out_degree")
    )
    assert max_period_size(df, "quarter") == 2
    assert max_period_size(df, "year") == 6
    res = time_normalise(df, aggregation="quarter")
    assert res.window == 2
    got = {r["id"]: r for r in res.table.collect()}
    assert set(got) == {2, 3, 4, 5, 6}
    assert got[2]["quarter"] == "2020-1"
    assert got[2]["rescaled_mean_pr"] == pytest.approx(0.2)
    assert got[2]["rescaled_std_pr"] == pytest.approx(math.sqrt(0.02))
    with pytest.raises(ValueError):
        time_normalise(df, aggregation="minimum_valid")


def test_chronological_positions_break_date_ties_by_id(spark):
    df = spark.createDataFrame([(3, "2020-01-01"), (1, "2020-01-01"), (2, "2019-01-01")], "id bigint, d string").select(
        "id", F.to_date("d").alias("publication_date")
    )
    got = {r["id"]: r["position"] for r in chronological_positions(df).collect()}
    assert got == {2: 0, 1: 1, 3: 2}
