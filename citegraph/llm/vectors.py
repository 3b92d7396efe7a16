"""Cleaning of embedding tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: str) -> Column:
    """Whether a vector is there, not zero, and has finite components only; never null."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, group_col: str | None = None) -> DataFrame:
    """``id, vector, size, key, key2`` and ``part`` of rows that can be compared.

    Left out are rows with a null id, and vectors that are null, zero, or hold
    null or non-finite components. ``part`` is ``group_col``, if given; rows
    where it is null are left out too. Equal vectors (of equal ``part``) have
    equal ``key, key2``, a name of 128 bits.
    """
    vector = F.col(vector_col).cast("array<double>")
    picked = table.select(
        F.col(id_col).alias("id"),
        vector.alias("vector"),
        (F.col(group_col) if group_col else F.lit(0)).alias("part"),
    ).where("id IS NOT NULL AND part IS NOT NULL")
    return picked.where(comparable("vector")).select(
        "id",
        "part",
        F.size("vector").alias("size"),
        F.xxhash64("part", "vector").alias("key"),
        F.xxhash64(F.lit("second"), "vector", "part").alias("key2"),
        "vector",
    )
