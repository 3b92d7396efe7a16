"""Whitening of integer vectors: uncorrelated components of variance 1.

Spark adds up sums and the centred scatter, first within each task, so only
one number per pair of dimensions is shuffled and reaches the driver. There
a pivoted Cholesky factorisation and one-sided Jacobi rotations of its
triangular factor find the components, small ones as exactly as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citegraph.llm.storage import stored


def in_steps(vector: str | Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Entries as whole numbers: steps of ``1 / scale``, rounded down, plus ``shift``.

    Null if the vector is null or holds null or non-finite entries. Scaled
    entries must fit 64 bits.
    """
    entries = F.col(vector).cast("array<double>") if isinstance(vector, str) else vector
    finite = F.forall(entries, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(entries, lambda x: F.floor(x * scale).cast("long") + F.lit(shift)))


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor, order`` with ``factor @ factor.T == matrix[order][:, order]``.

    The factor is lower triangular and has as many columns as the matrix has rank.
    """
    rest, size = matrix.astype(float), len(matrix)
    order, factor = np.arange(size), np.zeros((size, size))
    least = 10 * size * np.finfo(float).eps * max(rest.diagonal(), default=0.0)
    for k in range(size):
        p = k + int(np.argmax(rest.diagonal()[k:]))
        if rest[p, p] <= least:
            return factor[:, :k], order
        for swapped in (rest, rest.T, factor, order):
            swapped[[k, p]] = swapped[[p, k]]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k + 1 :, k + 1 :] -= np.outer(factor[k + 1 :, k], factor[k + 1 :, k])
    return factor, order


def rotated_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor times a rotation that makes its columns orthogonal (one-sided Jacobi).

    Each step rotates disjoint pairs of columns at once; a sweep meets every pair.
    """
    columns = factor.copy()
    count = columns.shape[1]
    ring = np.arange(count + count % 2)  # the last number has no column if the count is odd
    for _ in range(sweeps):
        turned = False
        for _ in range(len(ring) - 1):
            i, j = ring[: len(ring) // 2], ring[len(ring) // 2 :][::-1]
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
            there = np.maximum(i, j) < count
            i, j = i[there], j[there]
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > 4 * np.finfo(float).eps * np.sqrt(aa * bb)
            if not turn.any():
                continue
            turned = True
            i, j, a, b = i[turn], j[turn], a[:, turn], b[:, turn]
            slope = (bb - aa)[turn] / (2 * ab[turn])
            tan = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.sqrt(1 + slope * slope))
            cos = 1 / np.sqrt(1 + tan * tan)
            columns[:, i], columns[:, j] = cos * (a - tan * b), cos * (b + tan * a)
        if not turned:
            break
    return columns


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and unit eigenvectors as columns, their largest entry positive."""
    factor, order = pivoted_cholesky(covariance)
    columns = rotated_columns(factor)
    norms = np.sqrt((columns * columns).sum(axis=0))
    falling = np.argsort(-norms, kind="stable")
    vectors = np.empty_like(columns)
    vectors[order] = columns / norms
    vectors, norms = vectors[:, falling], norms[falling]
    if vectors.size:
        largest = np.abs(vectors).argmax(axis=0)
        vectors = vectors * np.sign(vectors[largest, np.arange(len(norms))])
    return norms * norms, vectors


def _scatter(table: DataFrame, values: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all vectors of the products of each two of ``values``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                v = values(np.stack(batch["vector"]))
                total += v.T @ v
        yield pd.DataFrame({"place": np.arange(size * size), "value": total.ravel()})

    added = table.select("vector").mapInPandas(run, "place long, value double").groupBy("place").agg(F.sum("value"))
    out = np.zeros(size * size)
    for place, value in added.collect():  # one row per pair of dimensions
        out[place] = value
    return out.reshape(size, size)


def whiten(vectors: DataFrame, id_col: str, vector: Column, components: int = 32) -> DataFrame:
    """Project every vector on the leading components and scale these to variance 1.

    ``vector`` is an array of longs; rows where it is null or empty take no
    part. So do those of another length than most (of equally frequent
    lengths, the longest counts). Returns a row per vector and component:
    ``id, component`` (from 1), ``n`` (vectors), ``deviation`` (sum over
    dimensions of the square of ``n`` times the entry less the dimension's
    sum, exact), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (largest difference between the
    covariance of the whitened values, measured, and the identity). There
    are fewer components than asked for if the vectors span fewer
    dimensions, and no rows if all vectors are equal.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    table = stored(vectors.select(F.col(id_col).alias("id"), vector.alias("vector")).where("size(vector) > 0"), "vectors")
    lengths = table.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = lengths or (0, 0)
    table = table.where(F.size("vector") == size)
    sums = table.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect()  # one row per dimension
    total = [s for _, s in sorted(sums)]
    # Whole part and rest of each mean: whole numbers are centred without rounding first.
    whole = np.array([s // n for s in total], np.int64)
    over = [s - int(w) * n for s, w in zip(total, whole)]
    mean_rest = np.array([o / n for o in over])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - mean_rest

    covariance = _scatter(table, centred, size) / max(n, 1)
    values, directions = principal_components(covariance)
    values, directions = values[:components], directions[:, :components]
    project = directions / np.sqrt(values)
    explained = (values / max(np.trace(covariance), np.finfo(float).tiny)).tolist()
    spread = _scatter(table, lambda x: centred(x) @ project, len(values)) / max(n, 1)
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0.0))
    over_squared, doubled = sum(o * o for o in over), np.array(over, object)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["vector"])
            near = x - whole
            # (n * near - over) squared and added up; whole numbers of any size, as n may be large.
            squares, mixed = (near.astype(object) ** 2).sum(axis=1), near.astype(object) @ doubled
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "deviation": [Decimal(n * n * a - 2 * n * b + over_squared) for a, b in zip(squares, mixed)],
                    "values": list(centred(x) @ project),
                }
            )

    projected = table.mapInPandas(run, f"id {id_type}, deviation decimal(38,0), values array<double>")
    shares = F.array(*[F.lit(e) for e in explained]) if explained else F.array().cast("array<double>")
    return projected.select("id", "deviation", F.posexplode("values").alias("place", "whitened")).select(
        "id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
