"""Data-quality reports and guards for the ranking job's inputs.

These explain what the preparation does to dirty extracts — which records
it would silently lose, why each citation row is kept or dropped, which
ids repeat — and stop a run early when the inputs cannot work at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citegraph.config import Columns
from citegraph.functions.dates import date_form, filled_date, min_date, parse_filled_date
from citegraph.functions.ids import is_valid_numeric_id
from citegraph.operators.prepare import MIN_DATE, match_citations

_ID_TYPES = (T.StringType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class InputSchemaError(ValueError):
    """Raised when a configured input column is missing or has an unusable type."""


def input_schema_check(publications: DataFrame, citations: DataFrame, columns: Columns = Columns()) -> list[tuple]:
    """Rows ``(table_name, column_name, found, type_name, ok)`` per configured column.

    ``ok`` is true when the column exists (exact name) and holds text or
    integers. Only schemas are read, no data.
    """
    wanted = [
        ("publications", publications, columns.pub_id),
        ("publications", publications, columns.pub_date),
        ("publications", publications, columns.pub_type),
        ("citations", citations, columns.citing),
        ("citations", citations, columns.cited),
    ]
    rows = []
    for table, df, name in wanted:
        fields = {f.name: f.dataType for f in df.schema.fields}
        dtype = fields.get(name)
        found = dtype is not None
        ok = found and isinstance(dtype, _ID_TYPES)
        rows.append((table, name, found, dtype.simpleString() if found else None, bool(ok)))
    return rows


SCHEMA_CHECK_TYPE = "table_name string, column_name string, found boolean, type_name string, ok boolean"


def require_input_schema(publications: DataFrame, citations: DataFrame, columns: Columns = Columns()) -> None:
    """Raise :class:`InputSchemaError` when any configured column is unusable."""
    bad = [r for r in input_schema_check(publications, citations, columns) if not r[4]]
    if bad:
        detail = ", ".join(f"{t}.{c} ({'missing' if not f else ty})" for t, c, f, ty, _ in bad)
        raise InputSchemaError(f"unusable input columns: {detail}")


ISSUE_ORDER = ("bad_id", "no_date", "no_min_date", "unreadable_date", "repeated_id", "type_variant")
ROW_LOCAL_ISSUES = ("bad_id", "no_date", "no_min_date", "unreadable_date", "type_variant")


def row_issues(
    id_col: str = "id",
    date_col: str = "publication_date",
    type_col: str = "publication_type",
    type_value: str = "article",
    seed: int = 42,
    repeated: str | None = None,
) -> F.Column:
    """Issues of one publication row, in fixed order, as an array of names.

    ``repeated`` names a boolean column telling whether the id text occurs
    in more than one row; without it the ``repeated_id`` check is skipped.
    """
    i, d, t = F.col(id_col), F.col(date_col), F.col(type_col)
    tv = F.lit(type_value)
    stripped_type = F.regexp_replace(t, r"^\s+|\s+$", "")
    checks = [
        ("bad_id", ~is_valid_numeric_id(i)),
        ("no_date", d.isNull()),
        ("no_min_date", d.isNotNull() & min_date(d).isNull()),
        ("unreadable_date", d.isNotNull() & parse_filled_date(filled_date(i, d, seed)).isNull()),
        ("repeated_id", F.col(repeated) if repeated else F.lit(False)),
        ("type_variant", t.isNotNull() & (t != tv) & (F.lower(stripped_type) == F.lower(tv))),
    ]
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )


def flag_repeated_ids(pubs: DataFrame, id_col: str = "id", name: str = "_repeated") -> DataFrame:
    """Add a boolean column: the id text occurs in more than one row.

    Counting is an aggregation (map-side combined, so a hot id costs one
    partial count per task), joined back on the id.
    """
    counts = pubs.groupBy(id_col).agg((F.count(F.lit(1)) > 1).alias(name))
    return pubs.join(counts, pubs[id_col].eqNullSafe(counts[id_col]), "left").drop(counts[id_col])


def validate_publications(
    pubs: DataFrame,
    columns: Columns = Columns(),
    type_value: str = "article",
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Split publication rows into ``(quarantined, passed)``.

    Quarantined rows carry ``id, publication_date, publication_type,
    issues``; passed rows are the rows without issues, unchanged.
    """
    flagged = flag_repeated_ids(pubs, columns.pub_id)
    flagged = flagged.withColumn(
        "issues",
        row_issues(columns.pub_id, columns.pub_date, columns.pub_type, type_value, seed, repeated="_repeated"),
    )
    quarantined = flagged.where(F.size("issues") > 0).select(
        columns.pub_id, columns.pub_date, columns.pub_type, "issues"
    )
    passed = flagged.where(F.size("issues") == 0).select(*pubs.columns)
    return quarantined, passed


PRUNE_REASONS = (
    "null_end",
    "unknown_citing",
    "unknown_cited",
    "undated_citing",
    "undated_cited",
    "self",
    "not_earlier",
    "kept",
)


def citation_prune_reasons(cits: DataFrame, info: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Every citation row with the first reason that applies and its edge count.

    ``info`` holds the article rows with ``_min_date`` used for pruning.
    Reasons, in order: null_end, unknown_citing, unknown_cited,
    undated_citing, undated_cited, self, not_earlier, else kept.
    """
    citing, cited = columns.citing, columns.cited
    matched = match_citations(cits, info, columns, how="left")
    reason = (
        F.when(F.col(citing).isNull() | F.col(cited).isNull(), F.lit("null_end"))
        .when(F.col("citing_rows").isNull(), F.lit("unknown_citing"))
        .when(F.col("cited_rows").isNull(), F.lit("unknown_cited"))
        .when(F.size("citing_dates") == 0, F.lit("undated_citing"))
        .when(F.size("cited_dates") == 0, F.lit("undated_cited"))
        .when(F.col(citing) == F.col(cited), F.lit("self"))
        .when(F.col("edges") == 0, F.lit("not_earlier"))
        .otherwise(F.lit("kept"))
    )
    keep = [c for c in cits.columns]
    return matched.select(*keep, reason.alias("reason"), F.col("edges").cast("bigint").alias("edges"))


def prune_summary(reasons: DataFrame) -> DataFrame:
    """Citation rows and resulting edges per reason (reasons that occur)."""
    return reasons.groupBy("reason").agg(
        F.count(F.lit(1)).alias("citation_rows"), F.sum("edges").cast("bigint").alias("edges")
    )


def duplicate_publications(pubs: DataFrame, id_col: str = "id", date_col: str = "publication_date", updated_col: str = "updated_at") -> DataFrame:
    """Ids occurring in more than one row, and whether the copies agree.

    ``identical`` is true when all rows of the id are equal in every column
    (nulls equal to nulls).
    """
    everything = F.struct(*[F.col(f"`{c}`") for c in pubs.columns])
    grouped = pubs.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.col(date_col)).alias("n_dates"),
        F.min(updated_col).alias("first_updated_at"),
        F.max(updated_col).alias("last_updated_at"),
        F.min(everything).eqNullSafe(F.max(everything)).alias("identical"),
    )
    return grouped.where(F.col("n_rows") > 1).select(
        id_col,
        F.col("n_rows").cast("bigint"),
        F.col("n_dates").cast("bigint"),
        "first_updated_at",
        "last_updated_at",
        "identical",
    )


def date_precision_profile(
    pubs: DataFrame, columns: Columns = Columns(), seed: int = 42
) -> DataFrame:
    """Rows per (type, date form), with how many give a minimum date and how many read."""
    d, i = F.col(columns.pub_date), F.col(columns.pub_id)
    return pubs.groupBy(F.col(columns.pub_type).alias("publication_type"), date_form(d).alias("form")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(min_date(d)).alias("with_min_date"),
        F.count(parse_filled_date(filled_date(i, d, seed))).alias("readable"),
    )


__all__ = [
    "ISSUE_ORDER",
    "InputSchemaError",
    "MIN_DATE",
    "PRUNE_REASONS",
    "SCHEMA_CHECK_TYPE",
    "citation_prune_reasons",
    "date_precision_profile",
    "duplicate_publications",
    "input_schema_check",
    "prune_summary",
    "require_input_schema",
    "row_issues",
    "validate_publications",
]
