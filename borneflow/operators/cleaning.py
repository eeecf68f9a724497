"""Row-level cleaning: placeholder dates, partition dates, coordinates and
typing of the text feed. Each function is one projection or filter, so
Catalyst fuses it with its neighbours and pushes filters to the scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borneflow.functions.dates import (
    as_text,
    is_sentinel_text,
    null_if_sentinel,
    partition_date,
    resolve_run_date,
    strict_date,
    utc_timestamp,
)
from borneflow.functions.geo import lon_lat
from borneflow.functions.numbers import (
    FLAG_FALSE,
    FLAG_TRUE,
    boolean_from_text,
    decimal_from_text,
    digits_to_int,
)
from borneflow.functions.text import empty_to_null, strip_edges

DATE_COLUMN = "date_mise_en_service"


def date_like_columns(df: DataFrame) -> list[str]:
    """Columns whose name contains 'date' or 'time' in any case.

    The rule is deliberately by substring: 'consolidated_*' columns match.
    """
    return [c for c in df.columns if "date" in c.lower() or "time" in c.lower()]


def null_sentinel_dates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn empty text and year-000x placeholders into NULL in the date-like
    columns (or ``columns``). Other values, types and rows are kept; the
    operation is idempotent."""
    targets = set(date_like_columns(df) if columns is None else columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(
        *[
            null_if_sentinel(F.col(c), types[c]).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def filter_sentinel_dates(df: DataFrame, column: str = DATE_COLUMN) -> DataFrame:
    """Rows whose value in ``column``, as text, starts with '000' and a digit."""
    dtype = df.schema[column].dataType
    return df.where(is_sentinel_text(as_text(F.col(column), dtype)))


def derive_partition_date(
    df: DataFrame,
    run_date: dt.date | str | None = None,
    column: str = DATE_COLUMN,
    output: str = "partition_date",
) -> DataFrame:
    """Add ``partition_date``: the run date when ``column`` is NULL, else the
    date read from its leading y-M-d part, NULL when that is not a real date."""
    run_date = resolve_run_date(run_date)
    dtype = df.schema[column].dataType
    return df.withColumn(output, partition_date(F.col(column), dtype, run_date))


def add_date_parts(df: DataFrame, date_column: str = "partition_date") -> DataFrame:
    """Add (or replace) integer ``year``, ``month`` and ``day`` of a date."""
    d = F.col(date_column)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def with_partition_columns(
    df: DataFrame, run_date: dt.date | str | None = None, column: str = DATE_COLUMN
) -> DataFrame:
    """``derive_partition_date`` followed by ``add_date_parts``."""
    return add_date_parts(derive_partition_date(df, run_date, column))


def parse_coordinates(
    df: DataFrame, column: str = "coordonneesXY", lat_first: bool = False
) -> DataFrame:
    """Add double ``lon`` and ``lat`` read from coordinate text; the row and
    the text are kept. ``lat_first`` swaps the two items."""
    lon, lat = lon_lat(column, lat_first)
    return df.withColumns({"lon": lon, "lat": lat})


# Columns of the national feed holding yes/no flags.
FLAG_COLUMNS = (
    "prise_type_ef", "prise_type_2", "prise_type_combo_ccs", "prise_type_chademo",
    "prise_type_autre", "gratuit", "paiement_acte", "paiement_cb", "paiement_autre",
    "reservation", "station_deux_roues", "cable_t2_attache",
    "consolidated_is_lon_lat_correct", "consolidated_is_code_insee_verified",
)
DECIMAL_COLUMNS = ("puissance_nominale", "consolidated_longitude", "consolidated_latitude")
DATE_COLUMNS = ("date_mise_en_service", "date_maj")


def typed_national_feed(df: DataFrame) -> DataFrame:
    """Give the text national feed its types, unreadable values becoming NULL.

    Values are trimmed first and empty text is NULL. Flags read true/1 and
    false/0 in any case; ``nbre_pdc`` reads digit text; decimals accept '.'
    or ',' with no unit change; dates must be exactly yyyy-MM-dd with a year
    not starting with '000'; ``last_modified`` is ISO time. Other columns
    keep their text untouched.
    """

    def typed(name: str):
        clean = empty_to_null(strip_edges(F.col(name)))
        if name in FLAG_COLUMNS:
            return boolean_from_text(clean, FLAG_TRUE, FLAG_FALSE)
        if name == "nbre_pdc":
            return digits_to_int(clean)
        if name in DECIMAL_COLUMNS:
            return decimal_from_text(clean, comma_decimal=True)
        if name in DATE_COLUMNS:
            return strict_date(clean)
        if name == "last_modified":
            return utc_timestamp(clean)
        return F.col(name)

    return df.select(*[typed(c).alias(c) for c in df.columns])
