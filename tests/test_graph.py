"""Graph operators on hand-sized graphs with known answers, and against brute force."""

from __future__ import annotations

import random
from fractions import Fraction
from functools import partial

import pytest

from citegraph.operators import graph as G
from citegraph.operators import pagerank as pr
from citegraph.operators.pagerank import graph_metrics, pagerank, teleport_shares, walk_on
from citegraph.operators.sweep import ranges


def edges_df(spark, pairs):
    return spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "source bigint, target bigint")


def scores(result) -> dict:
    return {r["id"]: r["pagerank"] for r in result.ranks.collect()}


PAGERANK_CASES = [
    ("pair", [(2, 1)], {1: Fraction(3, 5), 2: Fraction(2, 5)}),
    ("chain", [(3, 2), (2, 1)], {1: Fraction(7, 17), 2: Fraction(6, 17), 3: Fraction(4, 17)}),
    (
        "diamond",
        [(4, 2), (4, 3), (2, 1), (3, 1)],
        {1: Fraction(9, 23), 2: Fraction(5, 23), 3: Fraction(5, 23), 4: Fraction(4, 23)},
    ),
    ("parallel", [(3, 1), (3, 1), (3, 2)], {1: Fraction(8, 21), 2: Fraction(1, 3), 3: Fraction(2, 7)}),
]


@pytest.mark.parametrize("name,pairs,expected", PAGERANK_CASES, ids=[c[0] for c in PAGERANK_CASES])
@pytest.mark.parametrize("method", ["power", "series"])
def test_pagerank_exact_fractions(spark, name, pairs, expected, method):
    got = scores(pagerank(edges_df(spark, pairs), method=method))
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(float(v), abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_personalised_pagerank_all_weight_on_one_vertex(spark):
    e = edges_df(spark, [(4, 2), (4, 3), (2, 1), (3, 1)])
    weights = spark.createDataFrame([(4, 2.5), (1, 0.0), (77, 3.0)], "id bigint, weight double")
    got = scores(pagerank(e, teleport=weights))
    assert got[1] == pytest.approx(1 / 7, abs=1e-12)
    assert got[2] == pytest.approx(1 / 7, abs=1e-12)
    assert got[3] == pytest.approx(1 / 7, abs=1e-12)
    assert got[4] == pytest.approx(4 / 7, abs=1e-12)


def test_teleport_shares_flags_and_normalises(spark):
    v = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    w = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, 0.0), (4, 5.0), (5, None)], "id bigint, weight double")
    rows = {r["id"]: r for r in teleport_shares(w, v).collect()}
    assert rows[1]["usable"] and rows[1]["share"] == pytest.approx(0.25)
    assert rows[2]["share"] == pytest.approx(0.75)
    assert rows[3]["is_vertex"] and not rows[3]["usable"] and rows[3]["share"] is None
    assert not rows[4]["is_vertex"] and rows[4]["share"] is None
    assert rows[5]["usable"] is False


def test_the_walk_ends_with_the_round_that_falls_below_epsilon(spark):
    # Nothing leaves a cycle, so each round keeps just half of the mass.
    res = pagerank(edges_df(spark, [(1, 2), (2, 1)]), method="series", epsilon=1e-3)
    assert res.iterations == 10 and res.last_change == 2**-10
    assert {r["pagerank"] for r in res.ranks.collect()} == {0.5}


def test_power_iteration_counts_rounds_and_stops_below_epsilon(spark):
    res = pagerank(edges_df(spark, [(4, 2), (4, 3), (2, 1), (3, 1)]), method="power")
    assert res.last_change < 1e-13
    assert 10 < res.iterations < 100
    capped = pagerank(edges_df(spark, [(4, 2), (4, 3), (2, 1), (3, 1)]), method="power", iterations=3)
    assert capped.iterations == 3


def test_cycle_detection_and_refusal(spark):
    cycle = edges_df(spark, [(1, 2), (2, 3), (3, 1)])
    assert not G.is_dag(cycle)
    with pytest.raises(G.CyclicGraphError):
        graph_metrics(cycle)
    got = scores(pagerank(cycle))
    for v in got.values():
        assert v == pytest.approx(1 / 3, abs=1e-12)
    assert not G.is_dag(edges_df(spark, [(1, 1)]))
    assert G.is_dag(edges_df(spark, [(3, 1), (3, 1), (2, 1)]))
    assert G.is_dag(spark.createDataFrame([], "source bigint, target bigint"))


def test_date_hint_cannot_fake_acyclicity(spark):
    # Levels claim 1 > 2 > 3, but the edge 3 -> 1 closes a cycle.
    cycle = edges_df(spark, [(1, 2), (2, 3), (3, 1)])
    hint = spark.createDataFrame([(1, 30), (2, 20), (3, 10)], "id bigint, level bigint")
    assert not G.is_dag(cycle, hint)
    # A wrong hint on an acyclic graph is repaired.
    dag = edges_df(spark, [(1, 2), (2, 3), (1, 3)])
    assert G.is_dag(dag, hint.select("id", (100 - hint.level).alias("level")))


def long_chain(n):
    return [(i + 1, i) for i in range(n)]


def test_long_chain_is_acyclic_and_deep(spark):
    e = edges_df(spark, long_chain(40))
    assert G.is_dag(e)
    depth = {r["id"]: r["depth"] for r in G.citation_depth(e).collect()}
    assert depth == {i: i for i in range(41)}


def brute_depth(pairs):
    children = {}
    nodes = set()
    for a, b in pairs:
        children.setdefault(a, set()).add(b)
        nodes.update((a, b))
    memo = {}

    def depth(v):
        if v not in memo:
            memo[v] = max((1 + depth(c) for c in children.get(v, ())), default=0)
        return memo[v]

    return {v: depth(v) for v in nodes}


def brute_core(pairs):
    core = set(pairs)
    while True:
        sources = {a for a, _ in core}
        targets = {b for _, b in core}
        nxt = {(a, b) for a, b in core if a in targets and b in sources}
        if nxt == core:
            return core
        core = nxt


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_depth_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    pairs = [(a, b) for a in range(1, 60) for b in range(a) if rnd.random() < 0.05]
    pairs += pairs[:5]
    got = {r["id"]: r["depth"] for r in G.citation_depth(edges_df(spark, pairs)).collect()}
    assert got == brute_depth(pairs)


def test_depth_sweeps_through_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(G, "ranges", partial(G.ranges, least=5))
    rnd = random.Random(7)
    pairs = [(a, b) for a in range(1, 60) for b in range(a) if rnd.random() < 0.08]
    # Levels that some links do not follow cost steps, not results.
    hint = spark.createDataFrame([(v, v if v % 7 else 0) for v in range(60)], "id bigint, level int")
    got = {r["id"]: r["depth"] for r in G.citation_depth(edges_df(spark, pairs), hint).collect()}
    assert got == brute_depth(pairs)


def test_depth_of_a_long_chain_takes_few_jobs(spark):
    chain = edges_df(spark, [(v + 1, v) for v in range(400)])
    hint = spark.range(401).selectExpr("id", "id AS level")
    spark.sparkContext.setJobGroup("long chain", "depth of a long chain")
    try:
        assert G.citation_depth(chain, hint).agg({"depth": "max"}).first()[0] == 400
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("long chain")) < 80
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_cycle_core_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(25), rnd.randrange(25)) for _ in range(40)]
    got = {(r["source"], r["target"]): r["n"] for r in G.cycle_core(edges_df(spark, pairs)).collect()}
    expected = brute_core(pairs)
    assert set(got) == expected
    for k, n in got.items():
        assert n == pairs.count(k)
    assert G.is_dag(edges_df(spark, pairs)) == (not expected)


def test_depth_refuses_cycles(spark):
    with pytest.raises(G.CyclicGraphError):
        G.citation_depth(edges_df(spark, [(1, 2), (2, 1), (3, 1)]))


def test_vertex_degrees_count_repeats(spark):
    e = edges_df(spark, [(3, 1), (3, 1), (3, 2), (2, 1)])
    got = {r["id"]: (r["in_degree"], r["out_degree"]) for r in G.vertex_degrees(e).collect()}
    assert got == {1: (3, 0), 2: (1, 1), 3: (0, 3)}
    assert sorted(r["id"] for r in G.graph_vertices(e).collect()) == [1, 2, 3]


def test_wrong_levels_neither_hide_nor_invent_cycles(spark):
    """Levels made up for the test: all equal, so that every edge of the chain has to be repaired."""
    chain = [(i, i + 1) for i in range(6)] + [(0, 1)]
    hint = spark.createDataFrame([(i, 5) for i in range(7)], "id long, level long")
    edges = spark.createDataFrame(chain, "source long, target long")
    assert G.edges_on_cycles(edges, hint).count() == 0
    looped = spark.createDataFrame([*chain, (3, 2), (3, 2)], "source long, target long")
    assert sorted(map(tuple, G.edges_on_cycles(looped, hint).collect())) == [(2, 3, 1), (3, 2, 2)]


def test_each_round_of_the_walk_is_computed_once(spark):
    moves = spark.createDataFrame([(2, 1, 1.0), (1, 1, None), (2, 2, None)], "source bigint, target bigint, w double")
    state = spark.createDataFrame([(1, 0.5, 0.5), (2, 0.5, 0.5)], "id bigint, m double, x double")
    for _ in range(6):
        state = walk_on(moves, state, 0.5)
    plan = state._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join" in line for line in plan.splitlines()) == 6
    assert {r["id"]: (r["m"], r["x"]) for r in state.collect()} == {1: (0.0, 0.75), 2: (0.0, 0.5)}


def test_one_pass_down_the_levels_gives_the_scores_of_the_walk(spark, monkeypatch):
    rng = random.Random(5)
    e = edges_df(spark, [(a, rng.randrange(a)) for a in range(1, 24) for _ in range(3)])
    # The hint is wrong about one vertex and says nothing about another.
    hint = spark.createDataFrame([(v, v if v != 20 else 22) for v in range(1, 24)], "id bigint, level bigint")
    levels = G.topological_levels(e, hint)
    walked = scores(pagerank(e, method="series"))
    monkeypatch.setattr(pr, "ranges", lambda vertices, hint, **_: ranges(vertices, hint, least=8))
    monkeypatch.setattr(pr, "walk_out", None)
    assert scores(pagerank(e, method="series", levels=levels)) == pytest.approx(walked, abs=1e-13)
