"""Distinct points of any period from one small summary per day.

A theta sketch keeps the smallest hashes of a day's point ids. Sketches of
several days merge into that of their union, and two of them tell how many
points they share, so old deliveries needn't be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borneflow.functions.dates import utc_date
from borneflow.functions.text import usable_point_id
from borneflow.operators.versions import KEY

# Hashes kept: two to this power. Counts up to that are exact; beyond it, the
# standard error of a union is 0.2%.
PRECISION = 18


def daily_points(changes: DataFrame, precision: int = PRECISION) -> DataFrame:
    """One row per UTC day of arrival: ``day`` and ``points``, the sketch of
    the point ids that changed. Copies of a change make no difference."""
    rows = changes.where(usable_point_id(KEY)).select(utc_date("received_at").alias("day"), KEY).where("day is not null")
    return rows.groupBy("day").agg(F.theta_sketch_agg(KEY, precision).alias("points"))


def points_in_periods(days: DataFrame, periods: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Points that changed in each of the ``periods`` (``period``, ``first``
    and ``last`` day), as one sketch per period."""
    inside = F.col("day").between(F.col("first"), F.col("last"))
    return days.join(F.broadcast(periods), inside).groupBy("period").agg(F.theta_union_agg("points", precision).alias("points"))


def compare_periods(points: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Every two periods with the points of each, of both and of either."""
    first = points.select(F.col("period").alias("first"), F.col("points").alias("a"))
    second = points.select(F.col("period").alias("second"), F.col("points").alias("b"))
    count = F.theta_sketch_estimate
    return first.join(second, F.col("first") < F.col("second")).select(
        "first",
        "second",
        count("a").alias("n_first"),
        count("b").alias("n_second"),
        count(F.theta_intersection("a", "b")).alias("n_both"),
        count(F.theta_union("a", "b", precision)).alias("n_either"),
    )


def weekly_overlap(days: DataFrame) -> DataFrame:
    """``compare_periods`` for the weeks, Monday to Sunday, of the stored
    days; there are few of them, whatever the number of changes."""
    monday = F.date_trunc("week", "day").cast("date")
    weeks = days.select(monday.alias("period")).distinct().select("period", F.col("period").alias("first"), F.date_add("period", 6).alias("last"))
    return compare_periods(points_in_periods(days, weeks)).withColumnsRenamed({"first": "first_week", "second": "second_week"})
