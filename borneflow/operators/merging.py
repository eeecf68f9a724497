"""Aligning and merging the national feed with a local feed of another schema.

The merge is a pure projection-and-union plan: no join and no shuffle, so
it streams both inputs straight through in one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borneflow.functions.numbers import text_to_type


def stamp_constant(df: DataFrame, column: str, value) -> DataFrame:
    """Set ``column`` to ``value`` on every row: replaced in place when the
    column exists, added after the others when it does not."""
    if column in df.columns:
        return df.select(*[F.lit(value).alias(c) if c == column else F.col(c) for c in df.columns])
    return df.withColumn(column, F.lit(value))


def shared_columns(first: DataFrame, second: DataFrame) -> list[str]:
    """Names present in both tables, matched case-sensitively, in the first
    table's order. Raises ``ValueError`` when there is none."""
    other = set(second.columns)
    shared = [c for c in first.columns if c in other]
    if not shared:
        raise ValueError("the two tables share no column name")
    return shared


def project_common_columns(first: DataFrame, second: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Narrow both tables to their shared columns, in the first table's order."""
    shared = shared_columns(first, second)
    return first.select(*shared), second.select(*shared)


def exclude_key_keep_nulls(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows whose ``column`` equals ``value`` exactly; NULL stays."""
    c = F.col(column)
    return df.where((c != F.lit(value)) | c.isNull())


def cast_to_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Cast each column to the type of its same-named (case-sensitive) field
    in ``target``; other columns are untouched. Unreadable values become
    NULL whatever the session's ANSI setting."""
    types = {f.name: f.dataType for f in target.fields}
    return df.select(
        *[
            text_to_type(F.col(f.name), f.dataType, types[f.name]).alias(f.name)
            if f.name in types
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every row of ``first`` then every row of ``second``, matched by column
    name, duplicates kept."""
    return first.unionByName(second)


def merge_sources(
    national: DataFrame,
    local: DataFrame,
    key_column: str = "code_insee_commune",
    excluded_value: str = "75056",
    label_column: str = "consolidated_commune",
    label: str = "Paris",
) -> DataFrame:
    """Replace one slice of the national feed with a local feed.

    The local rows are stamped with ``label``; national rows whose
    ``key_column`` is exactly ``excluded_value`` are dropped (before any cast,
    so the exact text decides); both sides keep their shared columns in
    national order; national values take the local feed's types. Rows of the
    same point in both feeds are all kept.
    """
    stamped = stamp_constant(local, label_column, label)
    shared = shared_columns(national, stamped)
    kept = exclude_key_keep_nulls(national, key_column, excluded_value)
    left, right = kept.select(*shared), stamped.select(*shared)
    return union_all(cast_to_schema(left, right.schema), right)


def cross_feed_overlap(
    national: DataFrame,
    local: DataFrame,
    key: str = "id_pdc_itinerance",
    key_column: str = "code_insee_commune",
    excluded_value: str = "75056",
) -> DataFrame:
    """Point ids present in both feeds (exact text, NULL excluded) with their
    rows in each feed and the national rows the merge keeps (code not exactly
    ``excluded_value``); those kept rows appear twice after the merge. Each
    side is reduced to one row per id before the join."""
    kept = F.coalesce(F.col(key_column) != F.lit(excluded_value), F.lit(True))
    n = (
        national.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_national"), F.count_if(kept).alias("n_national_kept"))
    )
    p = local.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_paris"))
    return n.join(p, key).select(key, "n_national", "n_paris", "n_national_kept")


def schema_drift_report(spark: SparkSession, national: DataFrame, local: DataFrame) -> DataFrame:
    """One row per column name of either schema: its type on each side, the
    status ('same', 'cast', 'national_only', 'local only' as 'paris_only')
    and its 1-based national position. Built from the schemas alone."""
    n_types = {f.name: f.dataType.simpleString() for f in national.schema.fields}
    l_types = {f.name: f.dataType.simpleString() for f in local.schema.fields}
    rows = []
    for pos, name in enumerate(national.columns, start=1):
        other = l_types.get(name)
        status = "national_only" if other is None else ("same" if other == n_types[name] else "cast")
        rows.append((name, n_types[name], other, status, pos))
    for name in local.columns:
        if name not in n_types:
            rows.append((name, None, l_types[name], "paris_only", None))
    schema = "column_name string, national_type string, paris_type string, status string, position int"
    return spark.createDataFrame(rows, schema)
