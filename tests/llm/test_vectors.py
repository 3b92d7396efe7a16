"""Vector search and near-duplicate vectors against brute force, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from citegraph.llm.cross_polytope import nearest_neighbours
from citegraph.llm.grid_join import near_duplicate_vectors
from citegraph.llm.whitening import in_steps, whiten

SHAPE = "vec_id long, embedding array<float>, label int, key string, rank int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 24))
    near = base[:60] + rng.normal(size=(60, 24)) * 0.08
    found = np.concatenate([base, near, base[:40], base[40:60] * 2, np.repeat(base[:1], 50, axis=0)]).astype(np.float32)
    made = [(i, v.tolist(), i % 500 % 3, "x", 1) for i, v in enumerate(found)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23]
    made += [(2000 + 20 * i, v, 1, "x", 1) for i, v in enumerate(odd)]
    return [*made, (3000, found[0].tolist(), None, "x", 1)]


def _usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


def test_nearest_neighbours(spark, rows):
    found = nearest_neighbours(spark.createDataFrame(rows, SHAPE), F.col("id") % 20 == 0, k=20).collect()
    ids = np.array([r[0] for r in rows if _usable(r[1])])
    vectors = np.array([r[1] for r in rows if _usable(r[1])], float)
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for i in ids[ids % 20 == 0]:
        scores = (vectors * vectors[ids == i][0]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:20]
        hits += len({ids[j] for j in order} & {v for v, _ in got[i]})
        assert len(got[i]) == 20 and got[i] == sorted(got[i], key=lambda x: (-x[1], x[0]))
        assert all(abs(s - scores[ids == v][0]) < 1e-9 for v, s in got[i])
    assert set(got) == set(ids[ids % 20 == 0])
    assert hits / (20 * len(got)) >= 0.9
    few = nearest_neighbours(spark.createDataFrame(rows[:5], SHAPE), F.col("id") == 0)
    assert few.count() == 4
    assert nearest_neighbours(spark.createDataFrame([], SHAPE), F.col("id") == 0).count() == 0


def test_near_duplicates(spark, rows):
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SHAPE)).collect()}
    assert len(found) == len(rows)
    good = [r for r in rows if _usable(r[1]) and r[2] is not None]
    unit = np.array([r[1] for r in good], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    group = np.array([r[0] for r in good])
    for _ in range(20):
        group = np.where(linked, group[None, :], 1 << 40).min(axis=1)
    want = {r[0]: (int(n) - 1, int(g)) for r, n, g in zip(good, linked.sum(axis=1), group)}
    for r in rows:
        links, component = want.get(r[0], (0, r[0]))
        assert (found[r[0]].n_links, found[r[0]].component_id, found[r[0]].kept) == (links, component, component == r[0])
    assert sum(n for n, _ in want.values()) > 100
    assert near_duplicate_vectors(spark.createDataFrame([], SHAPE)).count() == 0


def test_whitened_components_match_a_dense_solver(spark):
    rng = np.random.default_rng(8)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) / 4).round(4)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(data)]
    odd = [None, [0.1, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [], [1.0, 2.0]]
    rows += [(900 + i, v, "x", 1) for i, v in enumerate(odd)] + [(0, rows[0][1], "y", 2), (None, rows[1][1], "y", 2)]
    shape = "vec_id long, embedding array<double>, vector string, n int"
    found = whiten(spark.createDataFrame(rows, shape), "vec_id", in_steps("embedding"), components=4).collect()
    x = np.floor(np.concatenate([data, data[:2]]) * 64).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 4 * n and {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    by_component = {k: {r.id: r for r in found if r.component == k} for k in range(1, 5)}
    for k, own in by_component.items():
        got = np.array([own[i].whitened for i in range(300)])
        assert np.allclose(got * np.sign(got @ want[:300, k - 1]), want[:300, k - 1], atol=1e-6)
        assert np.isclose(own[0].explained, values[::-1][k - 1] / values.sum(), rtol=1e-9)
        assert own[None].whitened == own[1].whitened
        assert int(own[5].deviation) == int(((n * x[5] - total) ** 2).sum())


def test_whitening_of_flat_equal_and_missing_vectors(spark):
    shape = "vec_id long, embedding array<double>"
    flat = [(i, [float(i), 2.0 * i, 7.0]) for i in range(5)]
    assert {r.component for r in whiten(spark.createDataFrame(flat, shape), "vec_id", in_steps("embedding")).collect()} == {1}
    for rows in ([], [(1, None)], [(i, [1.0, 2.0]) for i in range(3)]):
        assert whiten(spark.createDataFrame(rows, shape), "vec_id", in_steps("embedding")).count() == 0
