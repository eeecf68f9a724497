"""Date expressions: placeholder detection and tolerant date parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borneflow.functions.common import ColumnLike, col_of

# Placeholder years written by some feeds: '0000' to '0009' at the very start.
SENTINEL_PATTERN = r"^000[0-9]"
# Leading 'year-month-day' with 1-4, 1-2 and 1-2 digits, after optional spaces.
LEADING_YMD = r"^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})"
# A date written exactly as yyyy-MM-dd and nothing else.
STRICT_YMD = r"^\d{4}-\d{2}-\d{2}$"


def as_text(c: Column, dtype: T.DataType) -> Column:
    return c if isinstance(dtype, T.StringType) else c.cast("string")


def is_sentinel_text(text: Column) -> Column:
    """True when the text starts with a year-000x placeholder (no trimming)."""
    return text.rlike(SENTINEL_PATTERN)


def null_if_sentinel(c: Column, dtype: T.DataType) -> Column:
    """NULL for empty text and year-000x placeholders; any other value and the
    column type are kept."""
    text = as_text(c, dtype)
    bad = (text == F.lit("")) | is_sentinel_text(text)
    return F.when(~bad, c)


def leading_date(text: ColumnLike) -> Column:
    """Date read from a leading y-M-d part, NULL when absent or not a real
    calendar date ('2021-3-5' and '2021-03-05 10:00' give 2021-03-05)."""
    text = col_of(text)
    parts = [F.regexp_extract(text, LEADING_YMD, i) for i in (1, 2, 3)]
    iso = F.concat_ws(
        "-", F.lpad(parts[0], 4, "0"), F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0")
    )
    return F.when(text.rlike(LEADING_YMD), F.try_to_date(iso, "yyyy-MM-dd"))


def strict_date(text: ColumnLike) -> Column:
    """Date from text that is exactly yyyy-MM-dd, a real date, with a year not
    starting with '000'; NULL otherwise."""
    text = col_of(text)
    ok = text.rlike(STRICT_YMD) & ~is_sentinel_text(text)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def resolve_run_date(run_date: dt.date | str | None) -> dt.date:
    """The run date, resolved once on the driver (UTC today when not given)."""
    if run_date is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    return run_date


def partition_date(c: Column, dtype: T.DataType, run_date: dt.date) -> Column:
    """Partition date of a commissioning date.

    NULL input takes the run date; a date or timestamp input is taken as its
    date; text is parsed by ``leading_date`` and stays NULL when unreadable.
    """
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        parsed = c.cast("date")
    else:
        parsed = leading_date(as_text(c, dtype))
    return F.when(c.isNull(), F.lit(run_date)).otherwise(parsed)


def iso_utc_text(ts: ColumnLike) -> Column:
    """Timestamp rendered as UTC ISO text with a '+00:00' offset, as the
    national feed writes it, whatever the session time zone."""
    wall = F.to_utc_timestamp(col_of(ts), F.current_timezone())
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def utc_date(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_timestamp(text: ColumnLike) -> Column:
    """Timestamp of ISO text with an offset; NULL when unreadable."""
    return col_of(text).try_cast("timestamp")
