"""Data-quality operators: rule-based quarantine, scorecards, exact
duplicates and repeated ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borneflow.functions.dates import is_sentinel_text, partition_date, resolve_run_date
from borneflow.functions.geo import lon_lat
from borneflow.functions.numbers import power_kw
from borneflow.functions.text import is_blank, is_placeholder_id, operator_key
from borneflow.operators.grouping import group_wide_rows

# Quarantine rules, in reporting order.
RULES = ("missing_id", "bad_coordinates", "bad_power", "bad_date")


def rule_flags(df: DataFrame, run_date: dt.date | str | None = None) -> dict[str, Column]:
    """Boolean (never NULL) column per rule, true when the row breaks it."""
    run_date = resolve_run_date(run_date)
    pid = F.col("id_pdc_itinerance")
    lon, lat = lon_lat("coordonneesXY")
    d = F.col("date_mise_en_service")
    derived = partition_date(d, df.schema["date_mise_en_service"].dataType, run_date)
    flags = {
        "missing_id": pid.isNull() | is_blank(pid) | is_placeholder_id(pid),
        "bad_coordinates": lon.isNull() | lat.isNull(),
        "bad_power": power_kw("puissance_nominale").isNull(),
        "bad_date": d.isNotNull() & (is_sentinel_text(d.cast("string")) | derived.isNull()),
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in flags.items()}


def with_reasons(df: DataFrame, run_date=None) -> DataFrame:
    """Add ``reasons``: the names of the broken rules, in rule order."""
    flags = rule_flags(df, run_date)
    reasons = F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in RULES]))
    return df.withColumn("reasons", reasons)


def quarantine_invalid_points(df: DataFrame, run_date=None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid rows, quarantined rows with their reasons)."""
    tagged = with_reasons(df, run_date)
    broken = F.size("reasons") > 0
    return tagged.where(~broken).drop("reasons"), tagged.where(broken)


def write_checked(df: DataFrame, path: str, run_date=None) -> str:
    """Write the valid rows to ``path/status=valid`` and the quarantined rows,
    with their reasons, to ``path/status=quarantined``.

    Each folder has a write of its own. A single write would sort every task's
    whole input by status to fill one folder after the other."""
    valid, quarantined = quarantine_invalid_points(df, run_date)
    valid.write.mode("overwrite").parquet(f"{path}/status=valid")
    quarantined.write.mode("overwrite").parquet(f"{path}/status=quarantined")
    return path


def read_valid(spark, path: str) -> DataFrame:
    """Rows that broke no rule, as written by ``write_checked``."""
    return spark.read.parquet(f"{path}/status=valid")


def read_quarantined(spark, path: str) -> DataFrame:
    """Quarantined rows with their reasons, as written by ``write_checked``."""
    return spark.read.parquet(f"{path}/status=quarantined")


def rule_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per rule (every rule listed)."""
    aggs = [F.count_if(F.array_contains("reasons", r)).alias(r) for r in RULES]
    entries = [F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_rows")) for r in RULES]
    return quarantined.agg(*aggs).select(F.inline(F.array(*entries)))


def check_and_split(df: DataFrame, path: str, run_date=None) -> dict[str, DataFrame]:
    """Write the checked rows to ``path`` (see ``write_checked``) and return
    the valid rows, the quarantined rows and the count per rule."""
    write_checked(df, path, run_date)
    quarantined = read_quarantined(df.sparkSession, path)
    return {
        "valid": read_valid(df.sparkSession, path),
        "quarantined": quarantined,
        "rule_counts": rule_counts(quarantined),
    }


def quality_scorecard_by_operator(df: DataFrame, run_date=None) -> DataFrame:
    """Per operator key: rows and the share of rows passing each rule."""
    flags = rule_flags(df, run_date)
    ok = {r: (~flags[r]).cast("double") for r in RULES}
    all_ok = (~(flags["missing_id"] | flags["bad_coordinates"] | flags["bad_power"] | flags["bad_date"])).cast("double")
    return df.groupBy(operator_key("nom_operateur").alias("operator_key")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(ok["missing_id"]).alias("ok_id"),
        F.avg(ok["bad_coordinates"]).alias("ok_coordinates"),
        F.avg(ok["bad_power"]).alias("ok_power"),
        F.avg(ok["bad_date"]).alias("ok_date"),
        F.avg(all_ok).alias("all_ok"),
    )


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with ``n_copies``."""
    return group_wide_rows(df, df.columns, F.count(F.lit(1)).alias("n_copies"))


def duplicate_point_ids(df: DataFrame, key: str = "id_pdc_itinerance") -> DataFrame:
    """Ids on two or more rows with their row count, distinct versions (whole
    rows compared) and distinct stations. Rows are first collapsed to
    distinct versions with their copy counts, then grouped by id."""
    versions = dedupe_exact_rows(df.where(F.col(key).isNotNull()))
    return (
        versions.groupBy(key)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.countDistinct("id_station_itinerance").alias("n_stations"),
        )
        .where(F.col("n_rows") >= 2)
    )
