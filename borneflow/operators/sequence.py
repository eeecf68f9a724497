"""Row numbers and next values within keys of any size.

A window partitioned by key sends every row of a key to one task, so one hot
key (a point re-sent millions of times) would serialise the job. Here a first
window numbers the rows within slices of time, and a second one runs over a
single summary row per slice, adding what earlier slices hold and carrying the
next slice's first value back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within_key(
    df: DataFrame, key: str, order: Sequence[Column], value: str, slice_seconds: int = 86_400
) -> DataFrame:
    """Add ``seq`` (1-based position within ``key`` by ``order``) and
    ``next_value`` (the next row's ``value`` within the key, NULL for the
    last). ``value`` is a timestamp column and must come first in ``order``,
    ascending with NULL first."""
    # Rows without a time form the first slice.
    part = F.coalesce(F.floor(F.unix_micros(value) / (slice_seconds * 1_000_000)), F.lit(-(1 << 62)))
    inside = Window.partitionBy(key, "_slice")
    ordered = inside.orderBy(*order)
    numbered = (
        df.withColumn("_slice", part)
        .withColumn("_place", F.row_number().over(ordered))
        .withColumn("_next", F.lead(value).over(ordered))
        .withColumn("_rows", F.count(F.lit(1)).over(inside))
    )
    slices = Window.partitionBy(key).orderBy("_slice")
    summary = numbered.where(F.col("_place") == 1).select(
        F.col(key).alias("_key"),
        F.col("_slice").alias("_of"),
        (F.sum("_rows").over(slices) - F.col("_rows")).alias("_before"),
        F.lead(value).over(slices).alias("_carry"),
    )
    joined = numbered.join(summary, (F.col(key).eqNullSafe(F.col("_key"))) & (F.col("_slice") == F.col("_of")))
    following = F.when(F.col("_place") == F.col("_rows"), F.col("_carry")).otherwise(F.col("_next"))
    return joined.select(*df.columns, (F.col("_place") + F.col("_before")).alias("seq"), following.alias("next_value"))
