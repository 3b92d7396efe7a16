"""Built-in column expressions used throughout the library (no Python UDFs)."""

from citegraph.functions.dates import (
    PERIODS,
    date_form,
    fill_hash,
    filled_date,
    min_date,
    month_key,
    parse_cutoff,
    parse_filled_date,
    period_key,
    quarter_key,
    year_key,
)
from citegraph.functions.encode import column_as_text, flatten_list, stringify_table, struct_to_json
from citegraph.functions.ids import is_valid_numeric_id, numeric_id, numeric_id_strict, strip_prefix

__all__ = [
    "PERIODS",
    "column_as_text",
    "date_form",
    "fill_hash",
    "filled_date",
    "flatten_list",
    "is_valid_numeric_id",
    "min_date",
    "month_key",
    "numeric_id",
    "numeric_id_strict",
    "parse_cutoff",
    "parse_filled_date",
    "period_key",
    "quarter_key",
    "stringify_table",
    "strip_prefix",
    "struct_to_json",
    "year_key",
]
