"""References whose id is written differently from that of the record they mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blanks, then one of the known prefixes in any case, digits, and blanks.
WRITTEN_ID = r"\A[ \t\r\n]*(?i:pub\.|pub:|ref:)?([0-9]+)[ \t\r\n]*\z"


def read_id(text: str) -> Column:
    """The number an id text stands for, however its prefix and blanks are written; null if it is unreadable."""
    return F.expr(f"try_cast(nullif(regexp_extract(`{text}`, r'{WRITTEN_ID}', 1), '') AS bigint)")


def resolve_references(citations: DataFrame, publications: DataFrame, cited: str = "cited_id", pub_id: str = "id") -> DataFrame:
    """``cited_id, citations, number, outcome`` per cited id text that no publication carries exactly.

    The outcome is ``resolved`` if a publication's id reads as the same
    number, ``unknown`` if none does, and ``unreadable`` without a number.
    """
    rows = citations.where(F.col(cited).isNotNull()).groupBy(F.col(cited).alias("cited_id")).agg(F.count(F.lit(1)).alias("citations"))
    lost = rows.join(publications.select(F.col(pub_id).alias("cited_id")), "cited_id", "left_anti")
    known = publications.select(read_id(pub_id).alias("number")).where("number IS NOT NULL").distinct()
    outcome = F.when(F.col("number").isNull(), "unreadable").when(F.col("_known"), "resolved").otherwise("unknown")
    return (
        lost.withColumn("number", read_id("cited_id"))
        .join(known.withColumn("_known", F.lit(True)), "number", "left")
        .select("cited_id", "citations", "number", outcome.alias("outcome"))
    )
