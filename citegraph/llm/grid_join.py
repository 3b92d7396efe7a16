"""Near-duplicate embeddings by an epsilon grid order join.

For unit vectors, a cosine of at least c means a distance of at most
``sqrt(2 - 2c)``, epsilon. Vectors are sorted by the cells of a grid of that
width, laid over their leading principal directions. The sorted sequence is
cut into blocks, and intervals of blocks are joined recursively: a pair of
intervals whose boxes lie further apart than epsilon is skipped with all it
holds. Vectors meet only in the pairs of blocks that remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citegraph.llm.components import connected_components
from citegraph.llm.running_totals import unit_hash
from citegraph.llm.storage import stored
from citegraph.llm.vectors import comparable, usable_vectors
from citegraph.session import shuffle_partitions

DIRECTIONS = 6
#: Vectors from which the directions are estimated; they decide how much is skipped, not what is found.
SAMPLE = 4096
BLOCK = 1024
#: Intervals that one interval of the level above holds.
FAN = 16


def principal_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` directions, as columns, in which ``sample`` varies most."""
    centred = sample - sample.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :count]


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy())
    found = found / np.abs(found).max(axis=1, keepdims=True)  # squares of very large components would overflow
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _placed(distinct: DataFrame, epsilon: float) -> DataFrame:
    """Unit vectors with their place along the leading directions of vectors of their size."""
    drawn = distinct.orderBy(unit_hash("key"), "key").limit(SAMPLE).select("vector").collect()
    by_size: dict[int, list] = {}
    for (vector,) in drawn:
        by_size.setdefault(len(vector), []).append(vector)
    axes = {n: principal_directions(_unit(pd.Series([np.array(v) for v in found])), DIRECTIONS) for n, found in by_size.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("size"):
                unit = _unit(part["vector"])
                place = np.zeros((len(part), DIRECTIONS))
                own = axes.get(size, np.eye(size)[:, :DIRECTIONS])
                place[:, : own.shape[1]] = unit @ own
                yield part.assign(
                    vector=list(unit), place=list(place), cells=list(np.floor(place / epsilon).astype(np.int64))
                )

    kind = distinct.schema["part"].dataType.simpleString()
    return distinct.select("key", "key2", "part", "size", "rep", "copies", "vector").mapInPandas(
        run,
        f"key long, key2 long, part {kind}, size int, rep long, copies long, vector array<double>, "
        "place array<double>, cells array<long>",
    )


def _block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """``a, b``: pairs of blocks (also of one with itself) whose boxes are within epsilon."""
    boxes = [f(F.element_at("place", i + 1)).alias(f"{n}{i}") for i in range(DIRECTIONS) for n, f in (("lo", F.min), ("hi", F.max))]
    in_part = Window.partitionBy("part", "size").orderBy("block")
    leaves = stored(
        blocks.groupBy("part", "size", "block").agg(*boxes).withColumn("no", F.row_number().over(in_part) - 1), "boxes"
    )
    levels = math.ceil(math.log(max(2, leaves.agg(F.max("no")).first()[0] or 0) + 1, FAN))
    again = [f(c).alias(c) for i in range(DIRECTIONS) for c, f in ((f"lo{i}", F.min), (f"hi{i}", F.max))]
    gaps = [F.greatest(F.col(f"a.lo{i}") - F.col(f"b.hi{i}"), F.col(f"b.lo{i}") - F.col(f"a.hi{i}"), F.lit(0.0)) for i in range(DIRECTIONS)]
    near = sum((g * g for g in gaps), F.lit(0.0)) <= epsilon**2 + 1e-9
    pairs = leaves.select("part", "size", F.lit(0).alias("na"), F.lit(0).alias("nb")).distinct()
    for level in range(levels - 1, -1, -1):
        own = F.floor(F.col("no") / FAN**level)
        nodes = leaves.groupBy("part", "size", own.alias("n"), F.floor(own / FAN).alias("up")).agg(*again)
        a, b = nodes.alias("a"), nodes.alias("b")
        same = lambda x, up: (F.col(f"{x}.part") == F.col("p.part")) & (F.col(f"{x}.size") == F.col("p.size")) & (F.col(f"{x}.up") == F.col(f"p.{up}"))
        pairs = (
            pairs.alias("p").join(a, same("a", "na")).join(b, same("b", "nb"))
            .where((F.col("a.n") <= F.col("b.n")) & near)
            .select("p.part", "p.size", F.col("a.n").alias("na"), F.col("b.n").alias("nb"))
        )
    named = leaves.select("part", "size", "no", "block")
    return (
        pairs.join(named.withColumnsRenamed({"no": "na", "block": "a"}), ["part", "size", "na"])
        .join(named.withColumnsRenamed({"no": "nb", "block": "b"}), ["part", "size", "nb"])
        .select("part", "size", "a", "b")
    )


def _joined(pdf: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between two blocks: for each vector their number and the ``root`` of those it hangs together with."""
    left, right = pdf[pdf["block"] == pdf["a"]], pdf[pdf["block"] == pdf["b"]]
    linked = np.stack(left["vector"].to_numpy()) @ np.stack(right["vector"].to_numpy()).T >= min_cosine
    own = pdf["a"].iloc[0] == pdf["b"].iloc[0]
    if own:
        np.fill_diagonal(linked, False)
    roots = np.full(len(left), -1), np.full(len(right), -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        if roots[0][start] >= 0:
            continue
        new = np.array([start])
        while len(new):
            roots[0][new] = start
            across = np.flatnonzero(linked[new].any(axis=0) & (roots[1] < 0))
            roots[1][across] = start
            new = np.flatnonzero(linked[:, across].any(axis=1) & (roots[0] < 0))
    out = []
    for side, root, counts in ((left, roots[0], linked @ right["copies"].to_numpy()), (right, roots[1], left["copies"].to_numpy() @ linked)):
        met = root >= 0
        links = np.zeros_like(counts) if own and side is right else counts
        out.append(
            pd.DataFrame(
                {
                    "key": side["key"][met], "key2": side["key2"][met], "rep": side["rep"][met],
                    "links": links[met], "root": left["rep"].to_numpy()[root[met]],
                }
            )
        )
    return pd.concat(out)


def near_duplicate_vectors(
    table: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str | None = "label"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per input row.

    Vectors of one ``group_col`` value and of equal length are linked if their
    cosine is at least ``min_cosine``. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable by links, the row's
    own included, and ``kept`` tells whether that is the row itself. Rows that
    cannot be compared have no links and are kept: those with a null id or
    group, and vectors that are null, zero or hold null or non-finite
    components. Rows with equal ids count as one node. An empty table gives an
    empty result.
    """
    epsilon = math.sqrt(2 - 2 * min_cosine)
    usable = usable_vectors(table, id_col, vector_col, group_col)
    distinct = stored(
        usable.groupBy("key", "key2").agg(
            F.min("id").cast("long").alias("rep"), F.count(F.lit(1)).alias("copies"),
            F.first("part").alias("part"), F.first("size").alias("size"), F.first("vector").alias("vector"),
        ),
        "vectors",
    )
    in_order = _placed(distinct, epsilon).repartitionByRange(shuffle_partitions(table.sparkSession), "part", "size", "cells", "key")
    blocks = stored(
        in_order.sortWithinPartitions("part", "size", "cells", "key")
        .withColumn("block", F.floor(F.monotonically_increasing_id() / BLOCK)).drop("cells"),
        "blocks",
    )
    pairs = stored(_block_pairs(blocks, epsilon), "block-pairs")
    sides = pairs.withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))
    met = stored(
        blocks.drop("place").join(sides, ["part", "size", "block"])
        .groupBy("part", "size", "a", "b")
        .applyInPandas(lambda pdf: _joined(pdf, min_cosine), "key long, key2 long, rep long, links long, root long"),
        "links",
    )
    groups = connected_components(met, "rep", "root")
    links = met.groupBy("key", "key2").agg(F.sum("links").alias("links"))
    known = (
        distinct.drop("vector").join(links, ["key", "key2"], "left")
        .join(groups, F.col("rep") == F.col("node"), "left")
        .select("key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    compared = usable.select("id", "key", "key2").join(known, ["key", "key2"]).select("id", "n_links", "component_id")
    return _all_rows(table, compared, id_col, vector_col, group_col)


def _all_rows(table: DataFrame, compared: DataFrame, id_col: str, vector_col: str, group_col: str | None) -> DataFrame:
    """Add the rows that were not compared, each on its own."""
    bad = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), (F.col(group_col) if group_col else F.lit(0)).alias("part"))
    bad = bad.where(F.col("id").isNull() | F.col("part").isNull() | ~comparable("vector"))
    alone = bad.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"))
    return compared.unionByName(alone).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )
