"""Grouping wide rows whose keys seldom repeat.

Spark combines rows of a group within a task before the shuffle. Where most
groups are a single row, that holds a task's whole input in memory and saves
nothing. Here such rows are shuffled first and combined afterwards, in pieces
of the size of a shuffle partition. Only the groups that are large are still
combined before the shuffle, so that none of them fills a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups above this size are combined before the shuffle.
LARGE_GROUP = 10_000


def group_wide_rows(rows: DataFrame, by: list[str], *aggregates: Column, large: int = LARGE_GROUP) -> DataFrame:
    """``rows.groupBy(*by).agg(*aggregates)`` with bounded memory per task."""
    keyed = rows.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in by]))
    # One number per row is all that is counted here.
    sizes = keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_size"))
    often = F.broadcast(sizes.where(F.col("_size") > large).select("_hash"))
    parts = keyed.join(often, "_hash", "left_anti").repartition("_hash"), keyed.join(often, "_hash", "left_semi")
    few, many = (p.groupBy("_hash", *[F.col(f"`{c}`") for c in by]).agg(*aggregates).drop("_hash") for p in parts)
    return few.unionByName(many)
