"""Column expressions for partial publication dates.

Publication dates arrive as text of the forms ``YYYY``, ``YYYY-MM`` or
``YYYY-MM-DD`` plus a long tail of junk. Two derived dates matter:

* the *minimum date* — the earliest day a partial date allows. It is
  deterministic, so citation pruning never depends on the random fill;
* the *filled date* — year-only and month-only dates completed with a
  pseudo-random month/day so that papers do not pile up on 1 January.
  The "random" part is a seeded hash of the raw id, so a run is
  reproducible and equal inputs always give equal outputs.

Everything here is a plain Spark column expression: it runs inside
whole-stage codegen, with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict shape of a complete date built from fixed character positions.
_YMD_FIXED = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Shape accepted when reading a filled date: four-digit year, one- or
# two-digit month and day, nothing else (no blanks, no time suffix).
_YMD_LOOSE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

PERIODS = ("year", "quarter", "month")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def min_date(raw: str | Column) -> Column:
    """Earliest calendar date a partial date string allows.

    Year is characters 1-4; month is characters 6-7 when the text has at
    least 7 characters, else ``01``; day is characters 9-10 when it has at
    least 10, else ``01``. Anything after the tenth character is ignored.
    The result is null unless those pieces are digits forming a real date
    in years 0001-9999.
    """
    s = _col(raw)
    year = F.substring(s, 1, 4)
    month = F.when(F.length(s) >= 7, F.substring(s, 6, 2)).otherwise(F.lit("01"))
    day = F.when(F.length(s) >= 10, F.substring(s, 9, 2)).otherwise(F.lit("01"))
    ymd = F.concat_ws("-", year, month, day)
    ok = ymd.rlike(_YMD_FIXED) & (year != F.lit("0000"))
    return F.when(s.isNotNull() & ok, F.try_to_date(ymd, "yyyy-MM-dd"))


def fill_hash(raw_id: str | Column, seed: int = 42) -> Column:
    """Seeded hash of the raw id: first 8 hex digits of md5('<seed>:<id>')."""
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), _col(raw_id)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def filled_date(raw_id: str | Column, raw: str | Column, seed: int = 42) -> Column:
    """Complete a partial date string reproducibly.

    The text is split on ``-``. One part (including junk such as ``n.d.``
    or empty text) gets ``-MM-DD`` appended with ``MM = 1 + h mod 12`` and
    ``DD = 1 + (h div 12) mod 28``; two parts get ``-DD``; three or more
    parts are kept as they are. ``h`` is :func:`fill_hash` of the raw id.
    """
    s = _col(raw)
    h = fill_hash(raw_id, seed)
    mm = F.lpad((h % 12 + 1).cast("string"), 2, "0")
    dd = F.lpad((F.floor(h / 12) % 28 + 1).cast("string"), 2, "0")
    parts = F.size(F.split(s, "-", -1))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(parts == 1, F.concat(s, F.lit("-"), mm, F.lit("-"), dd))
        .when(parts == 2, F.concat(s, F.lit("-"), dd))
        .otherwise(s)
    )


def parse_filled_date(filled: str | Column) -> Column:
    """Read ``year-month-day`` text strictly; null when it is not a real date.

    Four-digit year 0001-9999, one- or two-digit month and day, and
    nothing else: blanks, time suffixes, slashes and impossible days fail.
    """
    s = _col(filled)
    ok = s.rlike(_YMD_LOOSE) & (F.substring(s, 1, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_date(s, "yyyy-M-d"))


def date_form(raw: str | Column) -> Column:
    """Precision class of a raw date: null, year, month, day or other."""
    s = _col(raw)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(s.rlike(r"\A[0-9]{4}\z"), F.lit("year"))
        .when(s.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), F.lit("month"))
        .when(s.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit("day"))
        .otherwise(F.lit("other"))
    )


def year_key(d: str | Column) -> Column:
    """Four-digit year of a date as text, zero-padded below 1000."""
    return F.lpad(F.year(_col(d)).cast("string"), 4, "0")


def month_key(d: str | Column) -> Column:
    """``YYYY-MM`` key of a date."""
    return F.concat(year_key(d), F.lit("-"), F.lpad(F.month(_col(d)).cast("string"), 2, "0"))


def quarter_key(d: str | Column) -> Column:
    """``YYYY-q`` key of a date with q in 1..4 and no letter Q (``2020-2``)."""
    return F.concat(year_key(d), F.lit("-"), F.quarter(_col(d)).cast("string"))


def period_key(period: str, d: str | Column) -> Column:
    """Key column for a supported normalisation period."""
    if period == "year":
        return year_key(d)
    if period == "quarter":
        return quarter_key(d)
    if period == "month":
        return month_key(d)
    raise ValueError(f"unknown period {period!r}; choose one of {list(PERIODS)}")


def parse_cutoff(cutoff: str) -> str:
    """Validate a ``YYYY-MM-DD`` cutoff and return it; raise on anything else."""
    import datetime
    import re

    if not isinstance(cutoff, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", cutoff):
        raise ValueError(f"date cutoff must be YYYY-MM-DD, got {cutoff!r}")
    try:
        datetime.datetime.strptime(cutoff, "%Y-%m-%d")
    except ValueError as exc:
        raise ValueError(f"date cutoff is not a real date: {cutoff!r}") from exc
    if cutoff.startswith("0000"):
        raise ValueError(f"date cutoff is not a real date: {cutoff!r}")
    return cutoff
