"""How closely the co-authors of each author work together.

Authors named by exactly the same bylines have the same co-authors, so they
become one team and are counted by its size. A byline of a thousand names
that publish together once is then a single team, without any pairs.

Triangles of teams are searched in blocks: teams are dealt to colours, and one
task gets the links between three colours. Links run from the team with fewer
names beside it to the one with more, which keeps every list of links short,
also for an author who shares a byline with almost everyone.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.operators.positions import global_positions
from citegraph.session import cut_lineage, shuffle_partitions

#: Links that one task gets, on average.
LINKS_A_TASK = 3_000_000
#: Pairs of links that a task looks at in one go.
PAIRS_AT_ONCE = 4_000_000


def _members(bylines: DataFrame, authors_col: str) -> tuple[DataFrame, DataFrame]:
    """``author, team, size``, and ``byline, team, size`` with the teams on each distinct byline."""
    named = F.filter(authors_col, lambda name: name.rlike(r"(?U)\S"))
    names = bylines.select(F.array_sort(F.array_distinct(named)).alias("names")).where("size(names) > 0")
    # Equal bylines count once; their name is made of 128 bits.
    key = F.struct(F.xxhash64("names").alias("a"), F.xxhash64(F.lit("second"), "names").alias("b"))
    seats = cut_lineage(names.select(key.alias("byline"), "names").dropDuplicates(["byline"]))
    seats = seats.select("byline", F.explode("names").alias("author"), (F.size("names") - 1).cast("bigint").alias("beside"))
    # A set of bylines is named by combined hashes, so an author with millions of them needs no list.
    authors = cut_lineage(
        seats.groupBy("author").agg(
            F.bit_xor(F.xxhash64("byline")).alias("k1"),
            F.bit_xor(F.xxhash64(F.lit("second"), "byline")).alias("k2"),
            F.sum("beside").alias("beside"),
        )
    )
    teams = authors.groupBy("k1", "k2", "beside").agg(F.count(F.lit(1)).alias("size"))
    teams = cut_lineage(global_positions(teams, ["beside", "k1", "k2"], name="team").select("k1", "k2", "team", "size"))
    authors = cut_lineage(authors.join(teams, ["k1", "k2"]).select("author", "team", "size"))
    return authors, cut_lineage(seats.join(authors, "author").select("byline", "team", "size").distinct())


def _closed(links: pa.Table) -> pa.Table:
    """``team, triangles``: pairs of authors in two other teams that are linked to a team and to each other.

    ``links`` run from ``a`` to ``b``. ``side`` tells whether a link joins the
    first and second corner of a triangle, the first and third, or the second and third.
    """
    # Several tasks share a machine's memory, so teams are numbered anew in 32 bits, one column at a time.
    ids = np.unique(np.concatenate([np.unique(links[c].to_numpy()) for c in "ab"]))
    a, b = (np.searchsorted(ids, links[c].to_numpy()).astype(np.int32) for c in "ab")
    size, found = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    size[a] = links["size_a"].to_numpy()
    size[b] = links["size_b"].to_numpy()
    side = links["side"].to_numpy()
    far, third = (np.sort(a[side == k].astype(np.int64) * len(ids) + b[side == k]) for k in (1, 2))
    near, middle = a[side == 0], b[side == 0]
    del a, b, side
    if not len(far) or not len(third):
        near, middle = near[:0], middle[:0]
    start, stop = (np.searchsorted(third, (middle.astype(np.int64) + k) * len(ids)) for k in (0, 1))
    last = (third % max(len(ids), 1)).astype(np.int32)
    del third
    steps = np.cumsum(stop - start)
    at = 0
    while at < len(near):
        # At least one link, and as many as have few enough continuations together.
        before = steps[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(steps, before + PAIRS_AT_ONCE, side="right")))
        count = stop[at:end] - start[at:end]
        link = np.repeat(np.arange(at, end, dtype=np.int32), count)
        place = np.repeat((start[at:end] - np.cumsum(count) + count).astype(np.int32), count)
        place += np.arange(len(link), dtype=np.int32)
        wanted = near[link].astype(np.int64) * len(ids)
        wanted += last[place]
        spot = np.searchsorted(far, wanted)
        met = far[np.minimum(spot, len(far) - 1, out=spot)] == wanted
        del wanted, spot
        link, place = link[met], place[met]
        x, y, z = near[link], middle[link], last[place]
        for own, one, other in ((x, y, z), (y, x, z), (z, x, y)):
            np.add.at(found, own, size[one] * size[other])
        at = end
    met = found > 0
    return pa.table({"team": ids[met], "triangles": found[met]})


def _team_triangles(links: DataFrame, links_a_task: int) -> DataFrame:
    """``team, triangles`` over all triangles of three teams, each found by one task."""
    # Enough colours for small tasks, and for work on every core.
    by_size = math.sqrt(3 * links.count() / links_a_task)
    colours = math.ceil(max(1.0, by_size, (2 * shuffle_partitions(links.sparkSession)) ** (1 / 3)))
    a, b = (F.col(c) % colours for c in "ab")
    every = F.sequence(F.lit(0), F.lit(colours - 1)).cast("array<bigint>")
    corners = lambda side, x, y, z: F.struct(F.lit(side).cast("byte").alias("side"), ((x * colours + y) * colours + z).alias("key"))
    tasks = F.concat(
        F.transform(every, lambda c: corners(0, a, b, c)),
        F.transform(every, lambda c: corners(1, a, c, b)),
        F.transform(every, lambda c: corners(2, c, a, b)),
    )
    dealt = links.select("*", F.explode(tasks).alias("task")).select("a", "b", "size_a", "size_b", "task.*")
    found = dealt.groupBy("key").applyInArrow(_closed, "team bigint, triangles bigint")
    return found.groupBy("team").agg(F.sum("triangles").alias("triangles"))


def author_triangles(bylines: DataFrame, authors_col: str = "authors", links_a_task: int = LINKS_A_TASK) -> DataFrame:
    """``author, coauthors, triangles, closeness``, one row per name in the arrays of ``authors_col``.

    Two names on one byline are co-authors. ``triangles`` counts the pairs of
    an author's co-authors that are co-authors themselves, ``closeness`` is
    their share of all such pairs, null with fewer than two co-authors. Names
    count by their exact text. Null names, names of white space only and null
    or empty bylines are passed over; repeated names and bylines change nothing.
    """
    authors, members = _members(bylines, authors_col)
    a, b = (members.select("byline", F.col("team").alias(c), F.col("size").alias(f"size_{c}")) for c in "ab")
    links = cut_lineage(a.join(b, "byline").where("a < b").select("a", "b", "size_a", "size_b").distinct())
    ends = F.explode(
        F.array(
            F.struct(F.col("a").alias("team"), F.col("size_b").alias("n")),
            F.struct(F.col("b").alias("team"), F.col("size_a").alias("n")),
        )
    )
    # Two members of one linked team are co-authors of each other.
    inside = F.expr("sum(n * (n - 1) div 2)")
    near = links.select(ends.alias("e")).select("e.*").groupBy("team").agg(F.sum("n").alias("others"), inside.alias("inside"))
    sums = near.join(_team_triangles(links, links_a_task), "team", "left").na.fill(0, ["triangles"])
    known = authors.join(sums, "team", "left").na.fill(0, ["others", "inside", "triangles"])
    # So are all in the author's own team, and each of them with everyone that the team is linked to.
    own = F.expr("(size - 1) * (size - 2) div 2 + (size - 1) * others")
    counted = known.select(
        "author", (F.col("size") - 1 + F.col("others")).alias("coauthors"), (own + F.col("inside") + F.col("triangles")).alias("triangles")
    )
    pairs = F.col("coauthors").cast("double") * (F.col("coauthors") - 1) / 2
    return counted.withColumn("closeness", F.try_divide(F.col("triangles").cast("double"), pairs))
