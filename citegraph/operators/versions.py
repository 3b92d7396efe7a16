"""Upsert of publication records: keep the latest version of every id.

Records arrive in several extracts (a current bulk extract, an older one
with other column types). Merging keeps, per exact id text, the row with
the latest ``updated_at``; on a tie a row of the current extract beats a
legacy one. The choice is an aggregation (``max`` over an ordered struct),
so it is commutative, associative and idempotent: merging the same rows
again, in any order or split into any batches, gives the same table, and
a hot id is reduced map-side instead of being collected in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMNS = ["id", "publication_date", "publication_type", "title", "updated_at", "origin"]
ORIGIN_RANK = {"legacy": 0, "current": 1}


def as_versions(df: DataFrame, origin: str) -> DataFrame:
    """Normalise one extract to the version columns (dates as text)."""
    if origin not in ORIGIN_RANK:
        raise ValueError(f"origin must be one of {sorted(ORIGIN_RANK)}, got {origin!r}")
    return df.select(
        F.col("id").cast("string").alias("id"),
        F.col("publication_date").cast("string").alias("publication_date"),
        F.col("publication_type").cast("string").alias("publication_type"),
        F.col("title").cast("string").alias("title"),
        F.col("updated_at"),
        F.lit(origin).alias("origin"),
    )


def merge_versions(*frames: DataFrame) -> DataFrame:
    """Latest version per id over any number of version tables."""
    if not frames:
        raise ValueError("nothing to merge")
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    rank = F.when(F.col("origin") == "current", F.lit(1)).otherwise(F.lit(0))
    best = allrows.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(
            F.struct(
                F.col("updated_at").alias("u"),
                rank.alias("r"),
                F.col("publication_date").alias("d"),
                F.col("publication_type").alias("t"),
                F.col("title").alias("ti"),
                F.col("origin").alias("o"),
            )
        ).alias("b")
    )
    return best.select(
        "id",
        F.col("b.d").alias("publication_date"),
        F.col("b.t").alias("publication_type"),
        F.col("b.ti").alias("title"),
        F.col("b.u").alias("updated_at"),
        F.col("b.o").alias("origin"),
    )


class VersionTable:
    """A Parquet table of latest publication versions, updated by upserts.

    Each upsert writes a new snapshot folder under ``root`` and never
    rewrites the snapshot it reads, so a failed upsert leaves the table as
    it was. ``current()`` reads the newest complete snapshot, also one that
    an earlier session wrote.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._snapshots = self._complete()

    def _complete(self) -> list[str]:
        """Snapshots under ``root`` whose write has ended, oldest first."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(self.root)
        files = folder.getFileSystem(conf)
        done = files.globStatus(jvm.org.apache.hadoop.fs.Path(folder, "snapshot-*/_SUCCESS")) or []
        return sorted(f.getPath().getParent().toString() for f in done)

    def current(self) -> DataFrame | None:
        if not self._snapshots:
            return None
        return self.spark.read.parquet(self._snapshots[-1])

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` (version columns) into the table; returns the new table."""
        existing = self.current()
        merged = merge_versions(updates) if existing is None else merge_versions(existing, updates)
        path = f"{self.root}/snapshot-{len(self._snapshots):06d}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").parquet(path)
        self._snapshots.append(path)
        return self.spark.read.parquet(path)
