"""Column expressions for publication ids.

Ids are text of the form ``pub.<digits>``. The ranking job turns them into
64-bit integers, which hash and shuffle far cheaper than strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]{1,19}\z"
PREFIX = "pub."


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_prefix(raw_id: str | Column) -> Column:
    """Remove one leading ``pub.`` (case-sensitive)."""
    c = _col(raw_id)
    return F.when(c.startswith(PREFIX), F.substring(c, len(PREFIX) + 1, 1 << 30)).otherwise(c)


def _digits_to_long(s: Column) -> Column:
    # Only plain ASCII digits are accepted (no sign, no blanks); try_cast
    # gives null on overflow, so no cast here can raise, ANSI mode or not.
    return F.when(s.rlike(_DIGITS), s.try_cast("bigint"))


def numeric_id(raw_id: str | Column) -> Column:
    """Numeric id, or null when the text after one leading ``pub.`` is not
    1-19 ASCII digits within the signed 64-bit range."""
    return _digits_to_long(strip_prefix(raw_id))


def is_valid_numeric_id(raw_id: str | Column) -> Column:
    """True when :func:`numeric_id` can read the id; false for null."""
    return numeric_id(raw_id).isNotNull()


def numeric_id_strict(raw_id: str | Column, what: str = "id") -> Column:
    """Numeric id; the job fails on the first value that is not an integer.

    Null input stays null. The failure does not depend on ANSI mode.
    """
    c = _col(raw_id)
    parsed = numeric_id(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(
                F.concat(F.lit(f"{what} is not an integer after removing 'pub.': "), c)
            ).cast("bigint")
        )
    )
