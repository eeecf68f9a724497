"""Physical plan checks: pruning and pushdown reach the Parquet scan, the
merge needs no shuffle, and table jobs stay inside the JVM (no Python UDF)."""

from __future__ import annotations

import pytest

from borneflow.plans import tables


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_ranking_reads_one_column(spark, small_dir, capsys):
    plan = plan_of(tables.top_by_city(spark, small_dir), capsys)
    assert "ReadSchema: struct<consolidated_commune:string>" in plan


def test_merge_has_no_shuffle_and_pushes_the_key_filter(spark, small_dir, capsys):
    plan = plan_of(tables.merge_sources(spark, small_dir), capsys)
    assert "Exchange" not in plan
    assert "PushedFilters: [Or(Not(EqualTo(code_insee_commune,75056)),IsNull(code_insee_commune))]" in plan


def test_commune_reference_is_broadcast(spark, small_dir, capsys):
    plan = plan_of(tables.count_by_department(spark, small_dir), capsys)
    assert "BroadcastHashJoin" in plan


NO_PYTHON = [
    "null_sentinel_dates", "merge_sources", "top_by_city", "count_by_city_normalized", "typed_national_feed",
    "latest_record_per_point", "upsert_point_updates", "quarantine_invalid_points", "power_class_histogram",
    "cross_feed_near_duplicates", "sample_points_by_department", "daily_change_summary",
]


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_in_plan(spark, small_dir, capsys, name):
    plan = plan_of(getattr(tables, name)(spark, small_dir), capsys)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_latest_record_combines_before_the_shuffle(spark, small_dir, capsys):
    plan = plan_of(tables.latest_record_per_point(spark, small_dir), capsys)
    # A partial aggregate runs before the exchange, so a hot point id ships
    # one row per task rather than all of its rows.
    assert plan.count("Aggregate") >= 2 and "Window" not in plan
