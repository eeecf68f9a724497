"""Jobs on empty tables, on extreme values and on a few rows."""

from __future__ import annotations

from collections import Counter

import pytest

from borneflow.operators import analytics as A
from borneflow.plans import layers, tables
from tests.conftest import TABLES

JOBS = [
    "upsert_point_updates", "refresh_bronze_dates", "scan_parquet_job", "write_partitioned_parquet_job", "verify_dataset", "list_partitions",
    "impute_power_model", "kmeans_station_clusters", "build_station_table", "merge_sources", "preview_rows", "point_history_versions",
]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_no_rows(spark, empty_dir, small_dir, job):
    found = getattr(tables, job)(spark, empty_dir)
    assert found.collect() == []
    assert found.columns


def test_preview_shows_rows_of_the_table(spark, small_dir):
    rows = Counter(tuple(r) for r in tables.national(spark, small_dir).collect())
    shown = Counter(tuple(r) for r in tables.preview_rows(spark, small_dir).collect())
    assert shown.total() == 5
    assert shown <= rows


def test_far_off_coordinates_are_left_out_of_the_grid(spark):
    # Made-up coordinates: one beyond any cell number.
    points = spark.createDataFrame([("[1e300, 2]", "S1"), ("[2.35, 48.85]", "S1"), ("[2.36,48.86]", "S2")], "coordonneesXY string, id_station_itinerance string")
    assert [tuple(r) for r in A.coverage_grid_density(points).collect()] == [(23, 488, 2, 2)]


def test_writes_count_their_rows(spark, small_dir):
    out = layers.run_pipeline(spark, tables.run_config(spark, small_dir))
    n = out["silver.silver"].count()
    assert out["silver.row_count"].first().n_rows == out["gold_detail.row_count"].first().n_rows == n > 0
