"""Reports returned as DataFrames: counts, profiles, audits and partition
listings. Multi-column reports are computed in one aggregation pass over the
data and then unpivoted, never one scan per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borneflow.functions.dates import as_text, is_sentinel_text
from borneflow.functions.text import is_blank
from borneflow.operators.cleaning import date_like_columns
from borneflow.schemas import PARTITION_KEYS

CITY_COLUMN = "consolidated_commune"


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, all rows counted."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def _unpivot_one_row(agg_row: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn the single row of an aggregation into one row per entry struct."""
    return agg_row.select(F.inline(F.array(*entries)))


def audit_date_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per date-like column, how many values start with a year-000x
    placeholder (no trimming; NULL and empty are not counted)."""
    names = list(date_like_columns(df) if columns is None else columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [
        F.count_if(F.coalesce(is_sentinel_text(as_text(F.col(c), types[c])), F.lit(False))).alias(f"c{i}")
        for i, c in enumerate(names)
    ]
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("bad_count"))
        for i, c in enumerate(names)
    ]
    return _unpivot_one_row(df.agg(*aggs), entries)


def distinct_partitions(
    df: DataFrame, keys: Sequence[str] = ("partition_date", *PARTITION_KEYS)
) -> DataFrame:
    """Distinct partition keys (the NULL combination is one row)."""
    return df.select(*keys).distinct()


def count_by_city(df: DataFrame, column: str = CITY_COLUMN) -> DataFrame:
    """Rows per exact value of ``column`` (NULL is one group)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def top_by_city(df: DataFrame, column: str = CITY_COLUMN) -> DataFrame:
    """All groups of ``count_by_city`` by descending count, ties by name
    (binary order), NULL last. No limit."""
    return count_by_city(df, column).orderBy(F.desc("count"), F.asc_nulls_last(column))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, the table's row count and
    its column count."""
    n_cols = len(df.columns)
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("n").alias("n_rows"),
            F.lit(n_cols).cast("int").alias("n_columns"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return _unpivot_one_row(df.agg(F.count(F.lit(1)).alias("n")), entries)


def null_rate_by_column(df: DataFrame) -> DataFrame:
    """Per column: NULL count, blank count (empty or white space only) and
    the share of rows that are either."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        blank = is_blank(F.col(c).cast("string"))
        aggs.append(F.count_if(F.coalesce(blank, F.lit(False))).alias(f"b{i}"))
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n_null"),
            F.col(f"b{i}").alias("n_blank"),
            ((F.col(f"n{i}") + F.col(f"b{i}")) / F.col("n")).alias("empty_share"),
        )
        for i, c in enumerate(df.columns)
    ]
    return _unpivot_one_row(df.agg(*aggs), entries)


def verify_dataset(spark: SparkSession, path: str, keys: Sequence[str] = tuple(PARTITION_KEYS)) -> DataFrame:
    """Read a partitioned dataset back and count the rows of each partition
    (the NULL partition included). Only the partition folders are read. Keys
    are integers; a dataset without rows has no partitions."""
    folders = spark.read.schema(", ".join(f"`{k}` int" for k in keys)).parquet(path)
    return folders.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def latest_partitions(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest distinct partition dates with their parts, NULL last."""
    return distinct_partitions(df).orderBy(F.desc_nulls_last("partition_date")).limit(n)


def list_partitions(df: DataFrame, n: int = 20, keys: Sequence[str] = tuple(PARTITION_KEYS)) -> DataFrame:
    """The first ``n`` distinct partitions in ascending order, NULL first."""
    return df.select(*keys).distinct().orderBy(*[F.asc_nulls_first(k) for k in keys]).limit(n)


def preview_rows(df: DataFrame, n: int = 5, sort_key: Sequence[str] | str | None = None) -> DataFrame:
    """``n`` rows for inspection; the first ``n`` in ``sort_key`` order when
    one is given (a top-k, not a full sort)."""
    if sort_key:
        keys = [sort_key] if isinstance(sort_key, str) else list(sort_key)
        return df.orderBy(*keys).limit(n)
    return df.limit(n)
