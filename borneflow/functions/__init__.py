"""Column expressions used by the operators: text folding, dates, numbers and
coordinates. All are compositions of Spark built-in functions."""

from borneflow.functions.dates import (
    leading_date,
    null_if_sentinel,
    partition_date,
    resolve_run_date,
    strict_date,
)
from borneflow.functions.geo import haversine, lon_lat
from borneflow.functions.numbers import (
    boolean_from_text,
    decimal_from_text,
    flag_is_true,
    integer_from_text,
    power_kw,
    text_to_type,
)
from borneflow.functions.text import name_key, operator_key, remove_accents

__all__ = [
    "boolean_from_text",
    "decimal_from_text",
    "flag_is_true",
    "haversine",
    "integer_from_text",
    "leading_date",
    "lon_lat",
    "name_key",
    "null_if_sentinel",
    "operator_key",
    "partition_date",
    "power_kw",
    "remove_accents",
    "resolve_run_date",
    "strict_date",
    "text_to_type",
]
