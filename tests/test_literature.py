"""Reach, core numbers, bursts, growing rankings, similar titles and versions in force, on rows made up here."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citegraph.operators import coauthors, main_paths
from citegraph.operators.as_of import attach_version_in_force
from citegraph.operators.bursts import citation_bursts
from citegraph.operators.coauthors import author_triangles
from citegraph.operators.graph import CyclicGraphError
from citegraph.operators.incremental import RankedGraph
from citegraph.operators.pagerank import pagerank
from citegraph.operators.references import resolve_references
from citegraph.operators.venues import latest_venues, venue_top_shares

EDGES = "source bigint, target bigint"


def _graph(seed: int, vertices: int, edges: int) -> list[tuple[int, int]]:
    """Random edges with cycles, loops and repeats."""
    rng = random.Random(seed)
    return [(rng.randrange(vertices), rng.randrange(vertices)) for _ in range(edges)]


@pytest.mark.parametrize("width", [512, 3])
def test_main_paths_match_exact_counts(spark, monkeypatch, width):
    monkeypatch.setattr(main_paths, "RANGE", width)  # a narrow range makes small counts take the way of huge ones
    pairs = {(max(a, b), min(a, b)) for a, b in _graph(6, 16, 50) if a != b} | {(101, 100), (102, 101)}
    cited, citing = defaultdict(set), defaultdict(set)
    for a, b in pairs:
        cited[a].add(b)
        citing[b].add(a)
    vertices = sorted({v for pair in pairs for v in pair})
    after, before = {}, {}
    for v in vertices:
        after[v] = sum(after[w] for w in cited[v]) or 1
    for v in reversed(vertices):
        before[v] = sum(before[w] for w in citing[v]) or 1
    paths = {(a, b): before[a] * after[b] for a, b in pairs}
    first = {e for e, n in paths.items() if n == max(paths.values())}
    main = set(first)
    for end, others in ((1, lambda v: [(v, w) for w in cited[v]]), (0, lambda v: [(w, v) for w in citing[v]])):
        todo = {e[end] for e in first}
        while todo:
            ways = others(todo.pop())
            best = {e for e in ways if paths[e] == max(paths[w] for w in ways)}
            todo |= {e[end] for e in best}
            main |= best
    repeated = [*pairs, *list(pairs)[:20]]
    found = main_paths.main_paths(spark.createDataFrame(repeated, EDGES)).collect()
    assert len(found) == len(pairs)
    for r in found:
        assert r["log_paths"] == pytest.approx(math.log(paths[r["source"], r["target"]]), abs=1e-9)
        assert r["main"] == ((r["source"], r["target"]) in main)
    with pytest.raises(CyclicGraphError):
        main_paths.main_paths(spark.createDataFrame([(1, 2), (2, 1)], EDGES))


def test_main_paths_are_the_same_through_many_ranges(spark, monkeypatch):
    edges = spark.createDataFrame([(max(p), min(p)) for p in _graph(8, 30, 90) if p[0] != p[1]], EDGES)
    rows = lambda: {(r["source"], r["target"]): (round(r["log_paths"], 9), r["main"]) for r in main_paths.main_paths(edges).collect()}
    whole = rows()
    monkeypatch.setattr(main_paths, "ranges", partial(main_paths.ranges, least=8))
    assert rows() == whole


def test_bursts_of_a_steady_and_a_sudden_article(spark):
    years = range(2000, 2010)
    rows = [(1, y, 10) for y in years] + [(2, y, 40 if y in (2004, 2005) else 2) for y in years]
    rows += [(9, y, 900) for y in years]  # nearly all citations: never in a burst
    found = citation_bursts(spark.createDataFrame(rows, "id bigint, year int, r bigint")).collect()
    assert [(r["id"], r["first_year"], r["last_year"], r["citations"]) for r in found] == [(2, 2004, 2005, 80)]
    total = {y: sum(r for _, x, r in rows if x == y) for y in years}
    p = sum(r for i, _, r in rows if i == 2) / sum(total.values())
    gain = sum(40 * math.log(2) + (total[y] - 40) * math.log((1 - 2 * p) / (1 - p)) for y in (2004, 2005))
    assert found[0]["strength"] == pytest.approx(gain)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_updates_in_any_order_end_at_a_fresh_ranking(spark, scratch, order):
    pairs = [(a + b, b) for a, b in _graph(3, 40, 120) if a] + [(7, 3)] * 3
    batches = [pairs[i::3] for i in order]
    graph = RankedGraph.empty(spark)
    for i, batch in enumerate(batches):
        graph.update(spark.createDataFrame(batch, EDGES)).save(f"{scratch}/{i}")
        graph = RankedGraph.load(spark, f"{scratch}/{i}")
    fresh = pagerank(spark.createDataFrame(pairs, EDGES), method="power").ranks
    want = {r["id"]: r["pagerank"] for r in fresh.collect()}
    found = {r["id"]: r["pagerank"] for r in graph.scores().collect()}
    assert found.keys() == want.keys()
    assert max(abs(found[v] - want[v]) for v in want) < 1e-12
    same = graph.update(spark.createDataFrame([], EDGES)).scores().collect()
    assert {r["id"]: r["pagerank"] for r in same} == pytest.approx(found, abs=1e-15)


@pytest.mark.parametrize("rows_a_slice", [5, 1_000_000])
def test_versions_in_force_also_for_a_key_dealt_to_many_tasks(spark, rows_a_slice):
    rng, day = random.Random(5), datetime(2020, 1, 1)
    keys = ["hot"] * 60 + ["a", "b", "unknown", None]
    rows = [(rng.choice(keys), day + timedelta(days=rng.randrange(20)), i % 7) for i in range(200)]
    versions = [(k, day + timedelta(days=t), f"{k}{t}") for k in ("hot", "a", "b") for t in rng.sample(range(2, 25), 9)]
    versions += [(k, t, v + "later in order") for k, t, v in versions[:12]] + versions[:5]
    found = attach_version_in_force(
        spark.createDataFrame(rows, "key string, at timestamp, n int"),
        spark.createDataFrame(versions, "key string, since timestamp, name string"),
        "key", "at", "since", rows_a_slice,
    ).select("key", "at", "n", F.col("version.name"))
    want = []
    for key, at, n in rows:
        earlier = [(t, v) for k, t, v in versions if k == key and t <= at]
        last = max((t for t, _ in earlier), default=None)
        want.append((key, at, n, min((v for t, v in earlier if t == last), default=None)))
    assert Counter(tuple(r) for r in found.collect()) == Counter(want)


def test_references_written_differently(spark):
    known = ["pub.12", "7", " PUB:008 ", "pub.x"]
    cited = ["pub.12", "ref:12", "PUB.12 ", "\tpub:0007\n", "8", "pub.9", "pub.", "", "pub.12 3", "ref:99999999999999999999", "pub.x", "٣"]
    citations = spark.createDataFrame([(c,) for c in [*cited, "ref:12", None]], "cited_id string")
    found = resolve_references(citations, spark.createDataFrame([(k,) for k in known], "id string")).collect()
    assert {tuple(r) for r in found} == {
        ("ref:12", 2, 12, "resolved"),
        ("PUB.12 ", 1, 12, "resolved"),
        ("\tpub:0007\n", 1, 7, "resolved"),
        ("8", 1, 8, "resolved"),
        ("pub.9", 1, 9, "unknown"),
        *((c, 1, None, "unreadable") for c in ("pub.", "", "pub.12 3", "ref:99999999999999999999", "٣")),
    }


def test_venues_of_the_latest_record_and_their_share_of_the_top(spark):
    old, new = datetime(2020, 1, 1), datetime(2021, 1, 1)
    records = [(1, old, "A"), (1, new, "B"), (2, new, None), (2, new, "C"), (3, new, None)]
    records += [(i, new, "B") for i in range(4, 12)]
    venues = latest_venues(spark.createDataFrame(records, "id bigint, updated_at timestamp, venue string"))
    scores = [(i, 1.0 * i) for i in range(1, 12)] + [(1, 99.0), (3, -5.0)]
    found = venue_top_shares(spark.createDataFrame(scores, "id bigint, rescaled_pr double"), venues).collect()
    assert {tuple(r) for r in found} == {("B", 9, 2, 2 / 9), ("C", 1, 0, 0.0), (None, 1, 0, 0.0)}


@pytest.mark.parametrize("links_a_task", [40, 3_000_000])
def test_author_triangles_match_brute_force(spark, monkeypatch, links_a_task):
    monkeypatch.setattr(coauthors, "PAIRS_AT_ONCE", links_a_task)
    rng = random.Random(12)
    bylines = [[f"n{int(40 * rng.random() ** 2)}" for _ in range(rng.randrange(1, 6))] for _ in range(60)]
    bylines += [["hub", f"n{i}"] for i in range(0, 40, 2)] + [["hub"], ["alone"], ["alone", "alone"], ["N1", "n1 ", "n1"]]
    bylines += [[f"team{i}" for i in range(300)] + ["n3", "n4"], [f"team{i}" for i in range(300)] + ["n4", "n3"], ["x", "y"]]
    bylines += [None, [], [None], [" ", "\t\u00a0", "x", None]]
    near = defaultdict(set)
    for byline in bylines:
        names = {n for n in byline or [] if n and n.strip()}
        for name in names:
            near[name] |= names - {name}
    table = spark.createDataFrame([(b, 1) for b in bylines], "authors array<string>, team int")
    found = {r["author"]: tuple(r)[1:] for r in author_triangles(table, links_a_task=links_a_task).collect()}
    assert set(found) == set(near)
    for name, others in near.items():
        triangles = sum(b in near[a] for a, b in combinations(others, 2))
        pairs = len(others) * (len(others) - 1) / 2
        assert found[name] == (len(others), triangles, triangles / pairs if pairs else None)
    assert author_triangles(spark.createDataFrame([], "authors array<string>")).count() == 0


def test_triangles_of_many_links_need_little_memory():
    rng = np.random.default_rng(5)
    ends = np.sort(rng.integers(0, 100_000, (300_000, 2)), axis=1)
    sizes, side = np.ones(len(ends), np.int64), rng.integers(0, 3, len(ends)).astype(np.int8)
    links = pa.table({"a": ends[:, 0], "b": ends[:, 1], "size_a": sizes, "size_b": sizes, "side": side})
    tracemalloc.start()
    coauthors._closed(links)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * len(ends)  # bytes beside the links themselves
