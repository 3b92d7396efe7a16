"""Approximate nearest neighbours by cross-polytope hashing.

A unit vector is turned at random and assigned to the nearest of the
signed axes, the corners of a cross-polytope. Each turn is three rounds of
random sign flips and a Hadamard transform, which takes ``n log n`` steps.
A query looks into the buckets of the axes nearest to it in every table, and
all vectors found there are ranked by their exact inner product.

Vectors of unlike length would break the link between angle and inner
product, so they are also bucketed by length, within a factor of about 1.4;
queries visit all lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citegraph.llm.storage import stored
from citegraph.llm.vectors import usable_vectors

#: Rows of a bucket, and queries to it, that one call compares.
BLOCK = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def axis_scores(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """How near each turned vector is to every signed axis: first all positive ones, then the negative."""
    size = vectors.shape[1]
    width = 1 << max(0, size - 1).bit_length()
    signs = np.random.default_rng([seed, table, size]).choice([-1.0, 1.0], (3, width))
    turned = np.pad(vectors, ((0, 0), (0, width - size)))
    for flip in signs:
        turned = hadamard(turned * flip)
    return np.concatenate([turned, -turned], axis=1)


def _hashed(rows: DataFrame, tables: int, probed: float | None, seed: int) -> DataFrame:
    """Rows with ``table`` and ``bucket``: the nearest axis, or the nearest ``probed`` share of all axes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby("size"):
                found = np.stack(part["vector"].to_numpy())
                for table in range(tables):
                    scores = axis_scores(found, table, seed)
                    count = 1 if probed is None else max(1, round(probed * scores.shape[1]))
                    nearest = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                    yield part.assign(table=table, buckets=list(nearest))

    shape = "key long, size int, band int, vector array<double>, table int, buckets array<int>"
    return rows.select("key", "size", "band", "vector").mapInPandas(run, shape)


def _best(pdf_queries: pd.DataFrame, pdf_rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows of largest inner product with each query."""
    if not len(pdf_queries) or not len(pdf_rows):
        return pd.DataFrame({"query": [], "key": [], "score": []})
    queries, rows = (np.stack(p["vector"].to_numpy()) for p in (pdf_queries, pdf_rows))
    scores = queries @ rows.T
    top = np.argpartition(-scores, k - 1, axis=1)[:, :k] if len(rows) > k else np.broadcast_to(np.arange(len(rows)), scores.shape)
    exact = (queries[:, None, :] * rows[top]).sum(axis=2)
    return pd.DataFrame(
        {
            "query": np.repeat(pdf_queries["key"].to_numpy(), top.shape[1]),
            "key": pdf_rows["key"].to_numpy()[top].ravel(),
            "score": exact.ravel(),
        }
    )


def _search(queries: DataFrame, rows: DataFrame, tables: int, probed: float, seed: int, k: int) -> DataFrame:
    """``query, key, score``: at least the ``k`` nearest of all ``rows`` in the buckets that each query visits."""
    probes = stored(_hashed(queries, tables, probed, seed).withColumn("bucket", F.explode("buckets")).drop("buckets", "band"), "probes")
    rows = rows.where(F.col("table") < tables)
    where = ["size", "table", "bucket"]
    row_blocks = rows.groupBy(*where, "band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("row_blocks"))
    query_blocks = probes.groupBy(*where).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("query_blocks"))
    grid = row_blocks.join(query_blocks, where)
    block = lambda count: F.pmod(F.xxhash64("key"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = probes.join(grid, where).withColumn("qb", block("query_blocks")).withColumn("rb", every("row_blocks"))
    right = rows.join(grid, [*where, "band"]).withColumn("rb", block("row_blocks")).withColumn("qb", every("query_blocks"))
    call = [*where, "band", "qb", "rb"]
    shown = [*call, "key", "vector"]
    left, right = (side.select(*shown).toDF(*shown) for side in (left, right))  # columns of their own for each side
    return (
        left.groupBy(*call)
        .cogroup(right.groupBy(*call))
        .applyInPandas(lambda q, r: _best(q, r, k), "query long, key long, score double")
        .distinct()
    )


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    k: int = 20,
    tables: int = 2,
    probed: float = 0.5,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row, the ``k`` other rows of largest inner product.

    ``is_query`` is a condition on ``id``. ``probed`` is the share of buckets
    that a query visits in each of the ``tables``. More of either finds more of
    the true neighbours and compares more vectors; clustered vectors need few,
    vectors without structure many. ``score`` is the inner product of the
    original vectors; equal scores rank by smaller id. Vectors that are null,
    zero, or hold null or non-finite components take no part, nor do rows with
    a null id; vectors of different sizes are not compared. A query with fewer
    than ``k`` others gets those. An empty table gives an empty result.
    """
    usable = usable_vectors(table, id_col, vector_col)
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    usable = stored(usable.withColumn("band", F.floor(F.log2(squared) + 0.5).cast("int")), "vectors")
    # Of equal vectors, only the k + 1 smallest ids can be among a query's nearest.
    in_copies = Window.partitionBy("key").orderBy("id")
    members = usable.select("key", "id").withColumn("n", F.row_number().over(in_copies)).where(F.col("n") <= k + 1).drop("n")
    members = stored(members, "members")
    distinct = usable.groupBy("key").agg(*[F.first(c).alias(c) for c in ("size", "band", "vector")])
    asked = usable.where(is_query).select("id", "key")
    queries = distinct.join(asked.select("key").distinct(), "key", "left_semi")

    rows = stored(_hashed(distinct, tables, None, seed).withColumn("bucket", F.col("buckets")[0]).drop("buckets"), "buckets")
    found = stored(_search(queries, rows, tables, probed, seed, k + 1), "found")
    # A query that met too few vectors, as in a small table, is compared with all of them.
    enough = found.groupBy("query").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k)
    short = stored(queries.join(enough, F.col("key") == F.col("query"), "left_anti"), "short-queries")
    if not short.isEmpty():
        again = _search(short, rows, 1, 1.0, seed, k + 1)
        found = found.join(enough, "query", "left_semi").unionByName(again)
    # Nearest distinct vectors first, then their ids.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first_id", "key")
    firsts = members.groupBy("key").agg(F.min("id").alias("first_id"))
    near = found.join(firsts, "key").withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    ranked = (
        asked.withColumnsRenamed({"id": "query_id", "key": "query"})
        .join(near.select("query", "key", "score"), "query")
        .join(members, "key")
        .where("id != query_id")
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    )
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
