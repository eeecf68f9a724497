"""The layered batch run: staging, bronze, silver and gold.

Each layer reads the previous layer's stored output, replaces its own output
whole, and refuses to read an output whose write did not commit (no
``_SUCCESS`` marker). A run stopped part-way is therefore restarted by
running it again: nothing needs cleaning by hand, and a half-written
dataset is never taken for a complete one.

All reports are returned as DataFrames rather than printed.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borneflow.functions.dates import resolve_run_date
from borneflow.operators.cleaning import null_sentinel_dates, parse_coordinates, with_partition_columns
from borneflow.operators.merging import merge_sources
from borneflow.operators.reports import (
    audit_date_columns,
    latest_partitions,
    list_partitions,
    profile_table,
    row_count,
    top_by_city,
)
from borneflow.schemas import NATIONAL_SCHEMA, PARIS_SCHEMA, PARTITION_KEYS
from borneflow.sinks.files import write_catalog_table, write_partitioned_parquet
from borneflow.sinks.jdbc import write_jdbc
from borneflow.sources.files import scan_csv_comma, scan_csv_semicolon, scan_parquet
from borneflow.sources.jdbc import scan_jdbc

log = logging.getLogger(__name__)


class IncompleteOutputError(RuntimeError):
    """A layer's input was not completely written by the layer before it."""


@dataclass(frozen=True)
class RunConfig:
    """Paths, connections and the run date of one layered run.

    ``root`` holds the staging (when no database is given), bronze and silver
    datasets. ``feed_format`` is "csv" (the delivered files: national comma-,
    Paris semicolon-separated) or "parquet". ``null_marker`` is the text that
    stands for NULL in the CSV feeds, which tells it from empty text; without
    one, empty fields are NULL. ``jdbc_url`` and ``jdbc_properties`` name the serving database;
    without them the staging and gold tables are Parquet datasets under
    ``root``. Schemas default to the known feed schemas; set them to None to
    let the CSV reader infer types instead.
    """

    national_path: str
    paris_path: str
    root: str
    run_date: dt.date | str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)
    staging_table: str = "stations"
    detail_table: str = "stations_cleaned"
    ranking_table: str = "top_by_cities"
    silver_table: str = "charging_stations_partitioned"
    national_schema: T.StructType | None = NATIONAL_SCHEMA
    paris_schema: T.StructType | None = PARIS_SCHEMA
    jdbc_batch_size: int = 10_000
    jdbc_write_partitions: int | None = 8
    feed_format: str = "csv"
    null_marker: str | None = None

    @property
    def staging_path(self) -> str:
        return f"{self.root}/staging/{self.staging_table}"

    @property
    def bronze_national_path(self) -> str:
        return f"{self.root}/bronze/stations"

    @property
    def bronze_paris_path(self) -> str:
        return f"{self.root}/bronze/paris_stations"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver/{self.silver_table}"

    def gold_path(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def resolved(self) -> "RunConfig":
        """A copy whose run date is fixed, so every layer sees the same one."""
        return RunConfig(**{**self.__dict__, "run_date": resolve_run_date(self.run_date)})


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a file write to ``path`` completed (its marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def read_committed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    if not is_committed(spark, path):
        raise IncompleteOutputError(f"{path} is missing or was not completely written")
    return scan_parquet(spark, path, schema)


def _publish(cfg: RunConfig, df: DataFrame, table: str) -> None:
    if cfg.jdbc_url:
        write_jdbc(
            df,
            cfg.jdbc_url,
            table,
            cfg.jdbc_properties,
            batch_size=cfg.jdbc_batch_size,
            num_partitions=cfg.jdbc_write_partitions,
        )
    else:
        df.write.mode("overwrite").parquet(cfg.gold_path(table))


def _read_published(spark: SparkSession, cfg: RunConfig, table: str) -> DataFrame:
    if cfg.jdbc_url:
        # The detail table is read by ranges of its day; the ranking is one row per commune.
        day = "day" if table == cfg.detail_table else None
        return scan_jdbc(spark, cfg.jdbc_url, table, cfg.jdbc_properties, partition_column=day)
    return read_committed(spark, cfg.gold_path(table))


# ---------------------------------------------------------------- staging

# The staging table has a column that only deals its rows into ranges for parallel reads.
READ_PART = "read_part"
READ_PARTS = 1024


def _read_feed(spark: SparkSession, cfg: RunConfig, path: str, sep: str, schema) -> DataFrame:
    if cfg.feed_format == "parquet":
        return scan_parquet(spark, path, schema)
    read = scan_csv_comma if sep == "," else scan_csv_semicolon
    options = {} if cfg.null_marker is None else {"nullValue": cfg.null_marker}
    return read(spark, path, schema=schema, infer_types=schema is None, **options)


def clean_national(raw: DataFrame) -> DataFrame:
    """The staging transformation: placeholder dates nulled."""
    return null_sentinel_dates(raw)


def stage_national_feed(spark: SparkSession, cfg: RunConfig) -> dict[str, DataFrame]:
    """Read the national CSV, null placeholder dates in date-like columns and
    replace the staging table. Returns the staged rows and reports: the
    profile of the raw feed and its placeholder audit (taken before
    cleaning, so it shows what was removed)."""
    raw = _read_feed(spark, cfg, cfg.national_path, ",", cfg.national_schema)
    staged = clean_national(raw)
    if cfg.jdbc_url:
        part = F.pmod(F.monotonically_increasing_id(), F.lit(READ_PARTS)).cast("int")
        write_jdbc(staged.withColumn(READ_PART, part), cfg.jdbc_url, cfg.staging_table, cfg.jdbc_properties,
                   batch_size=cfg.jdbc_batch_size, num_partitions=cfg.jdbc_write_partitions)
    else:
        staged.write.mode("overwrite").parquet(cfg.staging_path)
    out = _read_staging(spark, cfg)
    return {
        "staged": out,
        "profile": profile_table(raw),
        "audit": audit_date_columns(raw),
    }


def _read_staging(spark: SparkSession, cfg: RunConfig) -> DataFrame:
    if cfg.jdbc_url:
        df = scan_jdbc(spark, cfg.jdbc_url, cfg.staging_table, cfg.jdbc_properties,
                       partition_column=READ_PART, lower_bound=0, upper_bound=READ_PARTS).drop(READ_PART)
        if cfg.national_schema is not None:
            df = df.select(*[F.col(c).cast(cfg.national_schema[c].dataType).alias(c)
                             for c in cfg.national_schema.names])
        return df
    return read_committed(spark, cfg.staging_path, cfg.national_schema)


# ----------------------------------------------------------------- bronze


def _bronze_schema(feed: T.StructType | None) -> T.StructType | None:
    if feed is None:
        return None
    extra = [T.StructField("partition_date", T.DateType())] + [
        T.StructField(k, T.IntegerType()) for k in PARTITION_KEYS
    ]
    return T.StructType(list(feed.fields) + extra)


def _write_bronze(spark: SparkSession, df: DataFrame, path: str, run_date, schema) -> dict[str, DataFrame]:
    dated = with_partition_columns(df, run_date)
    write_partitioned_parquet(dated, path)
    back = read_committed(spark, path, schema)
    return {
        "bronze": back,
        "latest_partitions": latest_partitions(dated),
        "partitions": list_partitions(back),
        "row_count": row_count(back),
    }


def build_bronze_national(spark: SparkSession, cfg: RunConfig) -> dict[str, DataFrame]:
    """Staged national rows to Parquet partitioned by year, month and day of
    the commissioning date; reports the latest partitions, the first
    partitions read back and the row count read back."""
    cfg = cfg.resolved()
    return _write_bronze(spark, _read_staging(spark, cfg), cfg.bronze_national_path,
                         cfg.run_date, _bronze_schema(cfg.national_schema))


def build_bronze_paris(spark: SparkSession, cfg: RunConfig) -> dict[str, DataFrame]:
    """The Paris CSV, uncleaned, to Parquet partitioned like the national data."""
    cfg = cfg.resolved()
    raw = _read_feed(spark, cfg, cfg.paris_path, ";", cfg.paris_schema)
    return _write_bronze(spark, raw, cfg.bronze_paris_path, cfg.run_date,
                         _bronze_schema(cfg.paris_schema))


# ----------------------------------------------------------------- silver


def silver_rows(national_bronze: DataFrame, paris_bronze: DataFrame) -> DataFrame:
    """Merged rows with parsed coordinates (the silver transformation)."""
    return parse_coordinates(merge_sources(national_bronze, paris_bronze))


def build_silver(spark: SparkSession, cfg: RunConfig) -> dict[str, DataFrame]:
    """Both bronze datasets merged (the Paris feed replacing national rows
    coded 75056), coordinates parsed, written as a partitioned catalog table
    at the silver path. Returns the table read back by name, in merge order,
    and the number of rows written, counted by the write itself."""
    national = read_committed(spark, cfg.bronze_national_path, _bronze_schema(cfg.national_schema))
    paris = read_committed(spark, cfg.bronze_paris_path, _bronze_schema(cfg.paris_schema))
    merged = silver_rows(national, paris)
    order = merged.columns
    written = Observation()
    write_catalog_table(merged, cfg.silver_table, cfg.silver_path, observation=written)
    return {"silver": spark.table(cfg.silver_table).select(*order), "row_count": _counted(spark, written)}


def _counted(spark: SparkSession, written: Observation) -> DataFrame:
    """The row count that a write has observed, as ``row_count`` reports it."""
    return spark.createDataFrame([(written.get["n_rows"],)], "n_rows long")


def read_silver(spark: SparkSession, cfg: RunConfig) -> DataFrame:
    """The silver table read by path (not through the catalog)."""
    df = read_committed(spark, cfg.silver_path)
    front = [c for c in df.columns if c not in PARTITION_KEYS and c not in ("lon", "lat")]
    return df.select(*front, *PARTITION_KEYS, "lon", "lat")


# ------------------------------------------------------------------- gold


def build_gold_detail(spark: SparkSession, cfg: RunConfig) -> dict[str, DataFrame]:
    """Publish the silver rows unchanged to the detail table. Their count comes
    from the Parquet footers; a database write can't observe it."""
    silver = read_silver(spark, cfg)
    _publish(cfg, silver, cfg.detail_table)
    return {"detail": silver, "row_count": row_count(silver)}


def build_gold_ranking(spark: SparkSession, cfg: RunConfig) -> dict[str, DataFrame]:
    """Rank communes by silver row count and publish the ranking."""
    ranking = top_by_city(read_silver(spark, cfg))
    _publish(cfg, ranking, cfg.ranking_table)
    return {"ranking": ranking}


def stage_feed(spark: SparkSession, cfg: RunConfig) -> dict[str, DataFrame]:
    """The staging layer (see ``stage_national_feed``)."""
    return stage_national_feed(spark, cfg)


def build_bronze(spark: SparkSession, cfg: RunConfig) -> dict[str, DataFrame]:
    """The bronze layer: both feeds to date-partitioned Parquet."""
    out = {f"national.{k}": v for k, v in build_bronze_national(spark, cfg).items()}
    out.update({f"paris.{k}": v for k, v in build_bronze_paris(spark, cfg).items()})
    return out


def build_gold(spark: SparkSession, cfg: RunConfig) -> dict[str, DataFrame]:
    """The gold layer: the detail table, then the commune ranking."""
    return {**build_gold_detail(spark, cfg), **build_gold_ranking(spark, cfg)}


# ------------------------------------------------------------------- run

LAYERS = ("staging", "bronze_national", "bronze_paris", "silver", "gold_detail", "gold_ranking")


def run_pipeline(
    spark: SparkSession, cfg: RunConfig, layers: tuple[str, ...] = LAYERS
) -> dict[str, DataFrame]:
    """Run the given layers in order with one run date resolved up front.

    A failing layer raises and stops the run, so nothing later is published.
    Returns the outputs of every layer run; ``ranking`` is the published
    ranking when the gold layers ran.
    """
    cfg = cfg.resolved()
    steps = {
        "staging": stage_national_feed,
        "bronze_national": build_bronze_national,
        "bronze_paris": build_bronze_paris,
        "silver": build_silver,
        "gold_detail": build_gold_detail,
        "gold_ranking": build_gold_ranking,
    }
    out: dict[str, DataFrame] = {}
    for name in layers:
        log.info("running layer %s for %s", name, cfg.run_date)
        for key, value in steps[name](spark, cfg).items():
            out[f"{name}.{key}"] = value
    if "gold_ranking" in layers:
        out["ranking"] = out["gold_ranking.ranking"]
    return out


def published_ranking(spark: SparkSession, cfg: RunConfig) -> DataFrame:
    """The ranking table as stored, in ranking order."""
    df = _read_published(spark, cfg, cfg.ranking_table)
    return df.orderBy(F.desc("count"), F.asc_nulls_last("consolidated_commune"))
