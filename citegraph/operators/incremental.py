"""Scores of a citation graph that grows, kept up to date without ranking it anew.

PageRank is ``x / sum(x)``, where ``x`` solves ``x(v) = 1 + d * sum over
edges u->v of x(u) / out_degree(u)``. New citations change this sum only for
works cited by the citing works of the new rows. What ``x`` misses there is
its residual. The residual walks along the links, like the mass of a first
ranking, and is added where it passes; the rest of the graph keeps its
scores. A first ranking is the same update of an empty graph.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.operators.graph import distinct_edges, vertex_degrees
from citegraph.operators.pagerank import walk_out
from citegraph.session import cut_lineage


@dataclass
class RankedGraph:
    """``links`` (``source, target, n``) and ``vertices`` (``id, out_degree, x``) of a ranked graph."""

    links: DataFrame
    vertices: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "RankedGraph":
        return cls(
            spark.createDataFrame([], "source bigint, target bigint, n bigint"),
            spark.createDataFrame([], "id bigint, out_degree bigint, x double"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RankedGraph":
        return cls(spark.read.parquet(f"{folder}/links"), spark.read.parquet(f"{folder}/vertices"))

    def save(self, folder: str) -> None:
        """Save all that the next update needs under ``folder``, which must be new."""
        self.links.write.parquet(f"{folder}/links")
        self.vertices.write.parquet(f"{folder}/vertices")

    def scores(self) -> DataFrame:
        """``id, pagerank`` of every vertex."""
        total = self.vertices.agg(F.sum("x").alias("_total"))  # one row
        return self.vertices.join(F.broadcast(total)).select("id", (F.col("x") / F.col("_total")).alias("pagerank"))

    def update(self, edges: DataFrame, damping: float = 0.5, epsilon: float = 1e-13, iterations: int = 1000) -> "RankedGraph":
        """The graph with ``edges`` (``source, target``) added to it, and its scores.

        Repeated edges count each time, also those the graph has already.
        The order of several updates changes nothing beyond rounding.
        """
        added = cut_lineage(distinct_edges(edges))
        new = vertex_degrees(edges).select("id", F.col("out_degree").alias("more"))
        vertices = cut_lineage(
            self.vertices.join(new, "id", "full").select(
                "id",
                F.coalesce("out_degree", F.lit(0)).alias("before"),
                F.coalesce("more", F.lit(0)).alias("more"),
                F.col("x").isNull().alias("new"),
                F.coalesce("x", F.lit(0.0)).alias("x"),
            )
        )
        links = cut_lineage(
            self.links.select("source", "target", "n", F.lit(0).alias("plus"))
            .unionByName(added.select("source", "target", F.lit(0).alias("n"), F.col("n").alias("plus")))
            .groupBy("source", "target")
            .agg(F.sum("n").alias("n"), F.sum("plus").alias("plus"))
        )
        # What each work passes on now, less what it passed on before.
        changed = vertices.where("more > 0 AND NOT new").select(F.col("id").alias("source"), "before", "more", "x")
        now = (F.col("n") + F.col("plus")) / (F.col("before") + F.col("more"))
        then = F.when(F.col("before") > 0, F.col("n") / F.col("before")).otherwise(0.0)
        missing = links.join(changed, "source").select(F.col("target").alias("id"), (F.lit(damping) * F.col("x") * (now - then)).alias("m"))
        residual = missing.unionByName(vertices.where("new").select("id", F.lit(1.0).alias("m"))).groupBy("id").agg(F.sum("m").alias("m"))

        degrees = vertices.select(F.col("id").alias("source"), (F.col("before") + F.col("more")).alias("out_degree"))
        every = links.select("source", "target", (F.col("n") + F.col("plus")).alias("n"))
        shares = every.join(degrees, "source").select("source", "target", (F.col("n") / F.col("out_degree")).alias("w"))
        start = residual.select("id", "m", F.col("m").alias("x"))
        walked, _, _ = walk_out(shares, vertices, start, damping, epsilon * max(vertices.count(), 1), iterations)
        found = vertices.join(walked.select("id", F.col("x").alias("gain")), "id", "left").select(
            "id",
            (F.col("before") + F.col("more")).alias("out_degree"),
            (F.col("x") + F.coalesce("gain", F.lit(0.0))).alias("x"),
        )
        return RankedGraph(every, cut_lineage(found))
