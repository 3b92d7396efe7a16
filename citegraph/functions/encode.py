"""Turn any table into an all-text table, column by column.

Extracts of the same records often disagree on column types (a year as a
number in one file and as text in another). Converting every column to
text gives a common schema so the pieces can be stacked:

* a list becomes its non-null elements joined with ``,`` (no escaping);
  an empty list gives ``''`` and a null list stays null;
* a struct becomes compact JSON with every field in schema order and
  null fields written as ``null``; a null struct stays null;
* timestamps keep all six fractional digits;
* anything else is cast to text, null staying null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_JSON_OPTS = {"ignoreNullFields": "false"}


def _element_text(x: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(x, _JSON_OPTS)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(x, _TS_FORMAT)
    return x.cast("string")


def flatten_list(c: Column, dtype: T.ArrayType) -> Column:
    """Join list elements with ``,``; null elements are skipped."""
    elem = dtype.elementType
    if isinstance(elem, T.StringType):
        arr = c
    else:
        arr = F.transform(c, lambda x: _element_text(x, elem))
    return F.array_join(arr, ",")


def struct_to_json(c: Column) -> Column:
    """Compact JSON of a struct, keeping null fields."""
    return F.to_json(c, _JSON_OPTS)


def column_as_text(name: str, dtype: T.DataType) -> Column:
    """Text form of one column, under the same name."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.ArrayType):
        out = flatten_list(c, dtype)
    elif isinstance(dtype, (T.StructType, T.MapType)):
        out = struct_to_json(c)
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        out = F.date_format(c, _TS_FORMAT)
    elif isinstance(dtype, T.StringType):
        out = c
    else:
        out = c.cast("string")
    return out.alias(name)


def stringify_table(df: DataFrame) -> DataFrame:
    """All-text copy of ``df`` with column names and order unchanged."""
    return df.select([column_as_text(f.name, f.dataType) for f in df.schema.fields])
