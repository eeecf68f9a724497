"""Grouping of wide rows: the same groups as a plain aggregate, and no
combining of single rows before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from borneflow.operators.grouping import group_wide_rows
from borneflow.operators.quality import dedupe_exact_rows, duplicate_point_ids
from borneflow.operators.registry import point_registry
from borneflow.operators.versions import latest_record_per_point
from borneflow.plans import tables
from tests.conftest import rows_of
from tests.test_plans import plan_of


def test_large_and_small_groups_agree_with_a_plain_aggregate(spark):
    keys = F.when(F.col("id") % 3 == 0, F.lit("a")).when(F.col("id") % 50 == 1, None).otherwise(F.col("id").cast("string"))
    rows = spark.range(600).select(keys.alias("k"), (F.col("id") % 2).cast("double").alias("x.y"), "id")
    wanted = F.max(F.struct("id")).alias("last"), F.count(F.lit(1)).alias("n")
    for large in (5, 1_000):
        assert rows_of(group_wide_rows(rows, ["k", "x.y"], *wanted, large=large)) == rows_of(rows.groupBy("k", "`x.y`").agg(*wanted))


def test_rows_are_dealt_before_they_are_combined(spark, small_dir, capsys):
    national, paris = tables.national(spark, small_dir), tables.paris(spark, small_dir)
    for grouped in (latest_record_per_point(national), dedupe_exact_rows(national), duplicate_point_ids(national), point_registry(national, paris)):
        assert "REPARTITION_BY_COL" in plan_of(grouped, capsys)
