"""Jobs over a folder of Parquet tables.

Each function takes a session and the folder holding ``irve_points``,
``paris_points``, ``irve_updates`` and ``communes`` (one Parquet file or
folder each) and returns the job's result as a lazy DataFrame. Jobs that
store data write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borneflow.operators import analytics as A
from borneflow.operators import approx as X
from borneflow.operators import cleaning as C
from borneflow.operators import merging as M
from borneflow.operators import quality as Q
from borneflow.operators import reports as R
from borneflow.operators import versions as V
from borneflow.schemas import NATIONAL_COLUMNS
from borneflow.session import is_local, work_path
from borneflow.sinks.files import (
    replace_partitions,
    write_catalog_table as store_table,
    write_csv_folders,
    write_partitioned_parquet,
)
from borneflow.sources.files import read_table, scan_csv, scan_parquet

# Run date used when a job needs a fixed one and none is configured.
DEFAULT_RUN_DATE = dt.date(2025, 6, 18)


def run_date_of(spark: SparkSession) -> dt.date:
    """Run date from the session setting ``borneflow.run_date`` (ISO text),
    else 2025-06-18, so repeated runs give the same partitions."""
    value = spark.conf.get("borneflow.run_date", None)
    return dt.date.fromisoformat(value) if value else DEFAULT_RUN_DATE


def national(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "irve_points")


def paris(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "paris_points")


def changes(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "irve_updates")


def communes(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "communes")


# ---------------------------------------------------------- row operators


def null_sentinel_dates(spark, data_dir):
    return C.null_sentinel_dates(national(spark, data_dir))


def filter_sentinel_dates(spark, data_dir):
    return C.filter_sentinel_dates(national(spark, data_dir))


def derive_partition_date(spark, data_dir):
    return C.derive_partition_date(national(spark, data_dir), run_date_of(spark))


def add_date_parts(spark, data_dir):
    return C.add_date_parts(C.derive_partition_date(national(spark, data_dir), run_date_of(spark)))


def parse_coordinates(spark, data_dir):
    return C.parse_coordinates(national(spark, data_dir))


def typed_national_feed(spark, data_dir):
    return C.typed_national_feed(national(spark, data_dir))


def stamp_constant(spark, data_dir):
    return M.stamp_constant(paris(spark, data_dir), "consolidated_commune", "Paris")


def project_common_columns(spark, data_dir):
    first, _ = M.project_common_columns(
        national(spark, data_dir), M.stamp_constant(paris(spark, data_dir), "consolidated_commune", "Paris")
    )
    return first


def exclude_key_keep_nulls(spark, data_dir):
    return M.exclude_key_keep_nulls(national(spark, data_dir), "code_insee_commune", "75056")


def cast_to_schema(spark, data_dir):
    return M.cast_to_schema(national(spark, data_dir), paris(spark, data_dir).schema)


def union_all(spark, data_dir):
    cols = ["id_pdc_itinerance", "nom_operateur", "coordonneesXY", "consolidated_commune"]
    return M.union_all(national(spark, data_dir).select(*cols),
                       changes(spark, data_dir).select(*reversed(cols)))


def merge_sources(spark, data_dir):
    return M.merge_sources(C.null_sentinel_dates(national(spark, data_dir)), paris(spark, data_dir))


def schema_drift_report(spark, data_dir):
    return M.schema_drift_report(
        spark, national(spark, data_dir),
        M.stamp_constant(paris(spark, data_dir), "consolidated_commune", "Paris"),
    )


# ---------------------------------------------------------------- reports


def row_count(spark, data_dir):
    return R.row_count(national(spark, data_dir))


def audit_date_columns(spark, data_dir):
    return R.audit_date_columns(national(spark, data_dir))


def count_by_city(spark, data_dir):
    return R.count_by_city(national(spark, data_dir))


def top_by_city(spark, data_dir):
    return R.top_by_city(national(spark, data_dir))


def profile_table(spark, data_dir):
    return R.profile_table(national(spark, data_dir))


def null_rate_by_column(spark, data_dir):
    return R.null_rate_by_column(national(spark, data_dir))


def preview_rows(spark, data_dir):
    return R.preview_rows(national(spark, data_dir), 5)


def merged_ranking(spark, data_dir):
    """Communes ranked by charging points once the Paris feed replaces the
    national Paris rows (the silver ranking, computed without storage)."""
    merged = M.merge_sources(C.null_sentinel_dates(national(spark, data_dir)), paris(spark, data_dir))
    return R.top_by_city(merged)


# ------------------------------------------------- bronze-derived reports


def _bronze_national(spark, data_dir):
    """Write the bronze national dataset (staged rows, partitioned by date)
    to a new folder; its path and schema."""
    staged = C.null_sentinel_dates(national(spark, data_dir))
    path = work_path(spark, "bronze-national")
    rows = C.with_partition_columns(staged, run_date_of(spark))
    write_partitioned_parquet(rows, path)
    return path, rows.schema


def distinct_partitions(spark, data_dir):
    staged = C.null_sentinel_dates(national(spark, data_dir))
    return R.distinct_partitions(C.with_partition_columns(staged, run_date_of(spark)))


def latest_partitions(spark, data_dir):
    staged = C.null_sentinel_dates(national(spark, data_dir))
    return R.latest_partitions(C.with_partition_columns(staged, run_date_of(spark)))


def list_partitions(spark, data_dir):
    return R.list_partitions(scan_parquet(spark, *_bronze_national(spark, data_dir)))


def verify_dataset(spark, data_dir):
    return R.verify_dataset(spark, _bronze_national(spark, data_dir)[0])


def scan_parquet_job(spark, data_dir):
    """The bronze national dataset read back from its folders."""
    return scan_parquet(spark, *_bronze_national(spark, data_dir))


def write_partitioned_parquet_job(spark, data_dir):
    """Bronze Paris rows written as a partitioned Snappy dataset and read back."""
    rows = C.with_partition_columns(paris(spark, data_dir), run_date_of(spark))
    path = work_path(spark, "bronze-paris")
    write_partitioned_parquet(rows, path)
    return scan_parquet(spark, path, rows.schema).select(*rows.columns)


def refresh_bronze_dates(spark, data_dir):
    """Bronze national dataset after replacing only the partitions touched by
    the upsert changes."""
    path, schema = _bronze_national(spark, data_dir)
    batch = V.changes_as_national_rows(changes(spark, data_dir), NATIONAL_COLUMNS, run_date_of(spark))
    replace_partitions(batch, path)
    return scan_parquet(spark, path, schema)


# ------------------------------------------------------------ analytics


def count_by_insee_code(spark, data_dir):
    return A.count_by_insee_code(national(spark, data_dir), communes(spark, data_dir))


def count_by_department(spark, data_dir):
    return A.count_by_department(national(spark, data_dir), communes(spark, data_dir))


def count_by_operator(spark, data_dir):
    return A.count_by_operator(national(spark, data_dir))


def top_operators_per_department(spark, data_dir):
    return A.top_operators_per_department(national(spark, data_dir), communes(spark, data_dir))


def station_point_mismatch(spark, data_dir):
    return A.station_point_mismatch(national(spark, data_dir))


def power_stats_by_commune(spark, data_dir):
    return A.power_stats_by_commune(national(spark, data_dir), communes(spark, data_dir))


def power_class_histogram(spark, data_dir):
    return A.power_class_histogram(national(spark, data_dir))


def connector_mix_by_department(spark, data_dir):
    return A.connector_mix_by_department(national(spark, data_dir), communes(spark, data_dir))


def commissioning_by_month(spark, data_dir):
    return A.commissioning_by_month(V.latest_record_per_point(national(spark, data_dir)))


def yoy_commissioning_by_department(spark, data_dir):
    return A.yoy_commissioning_by_department(
        V.latest_record_per_point(national(spark, data_dir)), communes(spark, data_dir)
    )


def count_by_city_normalized(spark, data_dir):
    return A.count_by_city_normalized(national(spark, data_dir))


def commune_name_variants(spark, data_dir):
    return A.commune_name_variants(national(spark, data_dir))


def points_per_10k_inhabitants(spark, data_dir):
    return A.points_per_10k_inhabitants(national(spark, data_dir), communes(spark, data_dir))


def check_insee_codes(spark, data_dir):
    return A.check_insee_codes(national(spark, data_dir), communes(spark, data_dir))


def paris_district_status(spark, data_dir):
    return A.paris_district_status(paris(spark, data_dir))


def coverage_grid_density(spark, data_dir):
    return A.coverage_grid_density(national(spark, data_dir))


def power_unit_suspects(spark, data_dir):
    return A.power_unit_suspects(national(spark, data_dir), paris(spark, data_dir))


def flag_swapped_coordinates(spark, data_dir):
    return A.flag_swapped_coordinates(national(spark, data_dir))


def cross_feed_overlap(spark, data_dir):
    return M.cross_feed_overlap(national(spark, data_dir), paris(spark, data_dir))


# -------------------------------------------------------------- quality


def quarantine_invalid_points(spark, data_dir):
    """Valid and quarantined rows written to their own folders;
    returns the quarantined rows with their reasons."""
    checked = Q.check_and_split(national(spark, data_dir), work_path(spark, "checked-points"), run_date_of(spark))
    return checked["quarantined"]


def quality_scorecard_by_operator(spark, data_dir):
    return Q.quality_scorecard_by_operator(national(spark, data_dir), run_date_of(spark))


def dedupe_exact_rows(spark, data_dir):
    return Q.dedupe_exact_rows(national(spark, data_dir))


def duplicate_point_ids(spark, data_dir):
    return Q.duplicate_point_ids(national(spark, data_dir))


# ------------------------------------------------------------- versions


def latest_record_per_point(spark, data_dir):
    return V.latest_record_per_point(national(spark, data_dir))


def upsert_point_updates(spark, data_dir):
    """Current state of every point: the state table is built from the
    national feed, the changes are merged into it by key, and the merged
    table is read back."""
    from borneflow.streaming.changes import init_state, merge_changes_into_state, read_state

    state = work_path(spark, "point-state")
    init_state(national(spark, data_dir), state)
    merge_changes_into_state(spark, changes(spark, data_dir), state)
    return read_state(spark, state)


def ranking_after_updates(spark, data_dir):
    return V.ranking_after_updates(V.upsert_point_updates(national(spark, data_dir), changes(spark, data_dir)))


def point_history_versions(spark, data_dir):
    return V.point_history_versions(national(spark, data_dir), changes(spark, data_dir))


def active_points_by_day(spark, data_dir):
    deliveries = changes(spark, data_dir)
    versions = V.point_history_versions(national(spark, data_dir), deliveries, ("code_insee_commune",))
    return A.active_points_by_day(versions, deliveries, communes(spark, data_dir))


def daily_change_summary(spark, data_dir):
    return V.daily_change_summary(changes(spark, data_dir))


# -------------------------------------------------------------- approx


def approx_distinct_points_by_commune(spark, data_dir):
    return X.approx_distinct_points_by_commune(national(spark, data_dir))


def approx_power_quantiles(spark, data_dir):
    return X.approx_power_quantiles(national(spark, data_dir), communes(spark, data_dir))


def approx_top_operators(spark, data_dir):
    return X.approx_top_operators(national(spark, data_dir))


def sample_points_by_department(spark, data_dir):
    return X.sample_points_by_department(national(spark, data_dir), communes(spark, data_dir))


# --------------------------------------------------------------- export


def export_csv_by_department(spark, data_dir):
    """Latest record of every point written as CSV, one folder per
    department, and read back with the department from the folder name."""
    departments = communes(spark, data_dir)
    latest = V.latest_record_by_place(A.with_department(national(spark, data_dir), departments), "department")
    placed = A.place_in_communes(latest, departments, ("code_insee", "code_departement"))
    rows = placed.select(*NATIONAL_COLUMNS, "code_departement")
    path = work_path(spark, "export-by-department")
    write_csv_folders(rows, path, "code_departement", grouped=True)
    schema = "{}, code_departement string".format(", ".join(f"`{c}` string" for c in NATIONAL_COLUMNS))
    return scan_csv(spark, path, ",", schema)


# -------------------------------------------------------------- spatial


def cross_feed_near_duplicates(spark, data_dir):
    from borneflow.operators.spatial import cross_feed_near_duplicates as near

    return near(national(spark, data_dir), paris(spark, data_dir))


def link_stations_across_feeds(spark, data_dir):
    from borneflow.operators.linkage import link_stations

    return link_stations(national(spark, data_dir), paris(spark, data_dir))


def commune_spelling_clusters(spark, data_dir):
    from borneflow.operators.spelling import commune_spelling_clusters as clusters

    return clusters(national(spark, data_dir), communes(spark, data_dir))


def points_in_any_period(spark, data_dir):
    """Overlap of the weeks' changed points, from one stored summary per day."""
    from borneflow.operators.periods import daily_points, weekly_overlap

    path = work_path(spark, "points-by-day")
    daily_points(changes(spark, data_dir)).write.parquet(path)
    return weekly_overlap(spark.read.parquet(path))


def column_dependencies(spark, data_dir):
    """The rules between columns; the rows that break them are stored beside."""
    from borneflow.operators import dependencies

    points = national(spark, data_dir)
    rules = dependencies.column_dependencies(points)
    listed = [(r.determinant, r.dependent) for r in rules.collect()]
    dependencies.breaking_rows(points, listed).write.parquet(work_path(spark, "rows-breaking-rules"))
    return rules


def delivery_drift(spark, data_dir):
    """Shifts of the deliveries' fields, from one stored summary per delivery."""
    from borneflow.operators import drift

    path = work_path(spark, "delivery-summaries")
    drift.summarise_deliveries(changes(spark, data_dir)).write.parquet(path)
    return drift.delivery_drift(spark.read.parquet(path))


def commissioning_breaks(spark, data_dir):
    from borneflow.operators.breaks import commissioning_breaks as breaks

    return breaks(V.latest_record_per_point(national(spark, data_dir)), communes(spark, data_dir))


def fill_commune_from_nearest(spark, data_dir):
    from borneflow.operators.spatial import fill_commune_from_nearest as fill

    return fill(national(spark, data_dir), communes(spark, data_dir))


def repair_commune_codes(spark, data_dir):
    from borneflow.operators.spatial import repair_commune_codes as repair

    return repair(national(spark, data_dir), communes(spark, data_dir))


def fast_charger_gap_by_commune(spark, data_dir):
    from borneflow.operators.spatial import fast_charger_gap_by_commune as gap

    return gap(national(spark, data_dir), communes(spark, data_dir))


def next_station_sites(spark, data_dir):
    from borneflow.operators.sites import next_station_sites as sites

    return sites(national(spark, data_dir), communes(spark, data_dir))


def charging_stops_by_commune(spark, data_dir):
    from borneflow.operators.trips import charging_stops_by_commune as stops

    return stops(national(spark, data_dir), communes(spark, data_dir))


def site_clusters_connected(spark, data_dir):
    from borneflow.operators.graph import site_clusters_connected as sites

    return sites(national(spark, data_dir))


# --------------------------------------------------------------- layers


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def serving_database(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """JDBC URL and properties of the serving database.

    Taken from the session settings ``borneflow.jdbc.url``,
    ``borneflow.jdbc.driver``, ``borneflow.jdbc.user`` and
    ``borneflow.jdbc.password``. Without a URL, an embedded Derby database is
    created in a new work folder; it lives inside this Spark process and its
    work folder must be on a local file system.
    """
    url = spark.conf.get("borneflow.jdbc.url", None)
    props: dict[str, str] = {}
    for key in ("driver", "user", "password"):
        value = spark.conf.get(f"borneflow.jdbc.{key}", None)
        if value:
            props[key] = value
    if url:
        return url, props
    if not is_local(spark):
        raise RuntimeError("set borneflow.jdbc.url to the serving database")
    folder = work_path(spark, "serving-db")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    return f"jdbc:derby:{local};create=true", {"driver": DERBY_DRIVER, "pushDownPredicate": "false"}


def staging_database(spark: SparkSession) -> tuple[str | None, dict[str, str]]:
    """The database that holds the staging table of a run that publishes
    nothing: the serving database if every task can reach one. On a cluster
    without one there is none, and the staging table is stored as files."""
    if is_local(spark) or spark.conf.get("borneflow.jdbc.url", None):
        return serving_database(spark)
    return None, {}


def run_config(spark: SparkSession, data_dir: str, with_database: bool = True, publishes: bool = True):
    """A layered-run configuration over the Parquet tables of ``data_dir``,
    storing its datasets in a new work folder. Only a run that ``publishes``
    gold tables can't do without the serving database."""
    from borneflow.plans.layers import RunConfig

    database = serving_database if publishes else staging_database
    url, props = database(spark) if with_database else (None, {})
    return RunConfig(
        national_path=f"{data_dir.rstrip('/')}/irve_points.parquet",
        paris_path=f"{data_dir.rstrip('/')}/paris_points.parquet",
        root=work_path(spark, "layers"),
        run_date=run_date_of(spark),
        jdbc_url=url,
        jdbc_properties=props,
        feed_format="parquet",
    )


def _layers(spark, cfg, names):
    from borneflow.plans.layers import run_pipeline

    return run_pipeline(spark, cfg, tuple(names))


def build_bronze_national(spark, data_dir):
    cfg = run_config(spark, data_dir, publishes=False)
    return _layers(spark, cfg, ["staging", "bronze_national"])["bronze_national.bronze"]


def build_bronze_paris(spark, data_dir):
    cfg = run_config(spark, data_dir, with_database=False)
    return _layers(spark, cfg, ["bronze_paris"])["bronze_paris.bronze"]


def build_silver(spark, data_dir):
    cfg = run_config(spark, data_dir, publishes=False)
    return _layers(spark, cfg, ["staging", "bronze_national", "bronze_paris", "silver"])["silver.silver"]


def write_catalog_table(spark, data_dir):
    """The silver rows written as a partitioned external catalog table and
    read back through the table name."""
    return build_silver(spark, data_dir)


def build_gold_detail(spark, data_dir):
    from borneflow.plans.layers import _read_published

    cfg = run_config(spark, data_dir)
    out = _layers(spark, cfg, ["staging", "bronze_national", "bronze_paris", "silver", "gold_detail"])
    return _read_published(spark, cfg, cfg.detail_table).select(*out["gold_detail.detail"].columns)


def build_gold_ranking(spark, data_dir):
    from borneflow.plans.layers import published_ranking

    cfg = run_config(spark, data_dir)
    _layers(spark, cfg, ["staging", "bronze_national", "bronze_paris", "silver", "gold_ranking"])
    return published_ranking(spark, cfg)


def run_all_layers(spark, data_dir, cfg=None):
    from borneflow.plans.layers import LAYERS, published_ranking

    cfg = cfg or run_config(spark, data_dir)
    _layers(spark, cfg, LAYERS)
    return published_ranking(spark, cfg)


def rerun_after_stop(spark, data_dir, cfg=None):
    """An earlier run with another run date (through silver), then a run
    stopped after its bronze layers, then a restart from scratch: the silver
    table afterwards, which must hold no partition of the earlier runs."""
    from dataclasses import replace

    from borneflow.plans.layers import LAYERS, read_silver

    cfg = cfg or run_config(spark, data_dir)
    earlier = replace(cfg, run_date=cfg.run_date - dt.timedelta(days=30))
    _layers(spark, earlier, LAYERS[:4])
    _layers(spark, cfg, ["staging", "bronze_national", "bronze_paris"])
    _layers(spark, cfg, LAYERS)
    return read_silver(spark, cfg)


def run_incremental_layers(spark, data_dir, deliveries_per_run=15):
    """The layers built without changes, then refreshed from the national
    deliveries until none is left: the silver table afterwards."""
    from borneflow.plans import upkeep
    from borneflow.plans.layers import read_silver

    cfg, delivered = run_config(spark, data_dir), changes(spark, data_dir)
    upkeep.build_current_layers(spark, cfg, delivered.limit(0))
    while upkeep.refresh_national(spark, cfg, delivered, deliveries_per_run):
        pass
    return read_silver(spark, cfg)


def refresh_paris_slice(spark, data_dir, deliveries_per_run=15):
    """As ``run_incremental_layers`` for the deliveries of the Paris feed."""
    from borneflow.plans import upkeep
    from borneflow.plans.layers import read_silver

    cfg, delivered = run_config(spark, data_dir), read_table(spark, data_dir, "paris_updates")
    _layers(spark, cfg, ["staging", "bronze_national", "bronze_paris", "silver", "gold_ranking"])
    while upkeep.refresh_paris(spark, cfg, delivered, deliveries_per_run):
        pass
    return read_silver(spark, cfg)


def _served(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Replace a serving table with ``rows`` and read it back. One column more
    deals its rows into ranges, so that several tasks read it."""
    from borneflow.plans.layers import READ_PART, READ_PARTS
    from borneflow.sinks.jdbc import write_jdbc as write
    from borneflow.sources.jdbc import scan_jdbc

    url, props = serving_database(spark)
    part = F.pmod(F.monotonically_increasing_id(), F.lit(READ_PARTS)).cast("int")
    write(rows.withColumn(READ_PART, part), url, table, props)
    back = scan_jdbc(spark, url, table, props, READ_PART, lower_bound=0, upper_bound=READ_PARTS)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in rows.schema.fields])


def write_jdbc(spark, data_dir):
    """The Paris feed written twice to a serving table and read back."""
    rows = paris(spark, data_dir)
    _served(spark, rows, "paris_points_copy")
    return _served(spark, rows, "paris_points_copy")


def build_station_table(spark, data_dir):
    """Replace the serving table of charging stations and read it back."""
    return _served(spark, A.station_table(V.latest_record_per_point(national(spark, data_dir))), "charging_stations")


def build_point_registry(spark, data_dir):
    """Replace the catalog table ``charging_point_registry`` and read it back."""
    from borneflow.operators.registry import point_registry

    name = "charging_point_registry"
    rows = point_registry(national(spark, data_dir), paris(spark, data_dir))
    store_table(rows, name, work_path(spark, name), keys=())
    return spark.table(name)


# --------------------------------------------------------------- models


def kmeans_station_clusters(spark, data_dir):
    from borneflow.operators.ml import kmeans_station_clusters as clusters

    return clusters(national(spark, data_dir))


def impute_power_model(spark, data_dir):
    from borneflow.operators.ml import impute_power_model as impute

    return impute(national(spark, data_dir))


# ------------------------------------------------------- added analyses


def capacity_by_department(spark, data_dir):
    latest = V.latest_record_per_point(national(spark, data_dir))
    return A.capacity_by_department(latest, communes(spark, data_dir))


def stale_points_by_operator(spark, data_dir):
    latest = V.latest_record_per_point(national(spark, data_dir))
    return A.stale_points_by_operator(latest, run_date_of(spark))


def operator_power_capacity_by_department(spark, data_dir):
    state = V.upsert_point_updates(national(spark, data_dir), changes(spark, data_dir))
    return A.operator_power_capacity_by_department(state, communes(spark, data_dir))


def energy_price_by_operator(spark, data_dir):
    return A.energy_price_by_operator(V.latest_record_per_point(national(spark, data_dir)))


def commune_coverage_gaps(spark, data_dir):
    from borneflow.operators.spatial import commune_coverage_gaps as gaps

    return gaps(national(spark, data_dir), communes(spark, data_dir))


def audit_point_changes(spark, data_dir):
    return V.audit_point_changes(national(spark, data_dir), changes(spark, data_dir))
