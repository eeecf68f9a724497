"""Point versions: latest record per point, applying change deliveries, and
version histories.

"Latest wins" is computed as a ``max`` over a struct whose leading fields
are the ordering keys. That is an ordinary aggregate, so the rows of a point
re-sent a million times are combined on the map side: it ships one row per
task to the shuffle instead of all of its rows to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borneflow.functions.dates import iso_utc_text, resolve_run_date, utc_date, utc_timestamp
from borneflow.functions.text import strip_edges, usable_point_id
from borneflow.operators.cleaning import with_partition_columns
from borneflow.operators.grouping import LARGE_GROUP, group_wide_rows
from borneflow.operators.sequence import sequence_within_key
from borneflow.session import bounded_broadcast

KEY = "id_pdc_itinerance"
# One number is broadcast for each point that has changed its place.
MAX_MOVED_POINTS = 2_000_000
# Columns carried by the current state of a point.
STATE_VALUES = (
    "nom_operateur", "code_insee_commune", "consolidated_commune", "coordonneesXY",
    "puissance_nominale", "date_mise_en_service",
)


def normalized_action(c="action"):
    """Action trimmed and lower-cased."""
    return F.lower(strip_edges(c))


def latest_record_per_point(points: DataFrame) -> DataFrame:
    """Per usable point id, the row with the latest ``last_modified`` (UTC
    time of its ISO text); ties go to the greatest row comparing columns in
    table order, NULL lowest. Adds ``n_versions``, the rows with that id."""
    cols = points.columns
    ranked = F.struct(utc_timestamp("last_modified").alias("_ts"), *[F.col(c) for c in cols])
    rows = points.where(usable_point_id(KEY)).withColumn("_key", F.col(KEY))
    best = group_wide_rows(rows, ["_key"], F.max(ranked).alias("_best"), F.count(F.lit(1)).alias("n_versions"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols], "n_versions")


def latest_record_by_place(points: DataFrame, place: str, rows_per_part: int = 500_000) -> DataFrame:
    """``latest_record_per_point`` without ``n_versions``, for the points whose
    latest record has a ``place``. Rows come out grouped by place, in parts of
    about ``rows_per_part`` rows, so they can be written by place as they are.

    Nearly all points keep their place. Their rows are shuffled by it, and each
    point still finds its latest record there. Only points with rows in several
    places are shuffled by id first."""
    cols = points.columns
    rows = points.where(usable_point_id(KEY)).withColumn("_point", F.xxhash64(KEY))
    sizes = rows.groupBy("_point").agg(
        F.count(F.lit(1)).alias("n"), F.count(place).alias("placed"), F.min(place).alias("first"), F.max(place).alias("last")
    )
    several = (F.col("first") != F.col("last")) | F.col("placed").between(1, F.col("n") - 1)
    # Points with very many rows go there too: they are combined before the shuffle.
    apart = bounded_broadcast(sizes.where(several | (F.col("n") > LARGE_GROUP)).select("_point"), MAX_MOVED_POINTS)
    parts = F.broadcast(
        rows.where(F.col(place).isNotNull()).groupBy(place)
        .agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_part)).alias("_parts"))
    )
    moved = latest_record_per_point(rows.join(apart, "_point", "left_semi").select(*cols)).select(*cols)
    stayed = rows.join(apart, "_point", "left_anti").join(parts, place)
    ranked = F.struct(utc_timestamp("last_modified").alias("_ts"), *[F.col(c) for c in cols])
    latest = (
        stayed.withColumn("_part", F.pmod("_point", "_parts"))
        .repartition(place, "_part")
        .groupBy(place, "_part", KEY)
        .agg(F.max(ranked).alias("_best"))
        .select(*[F.col(f"_best.{c}").alias(c) for c in cols])
    )
    return latest.unionByName(moved.where(F.col(place).isNotNull()).hint("rebalance", place))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (re-deliveries are identical copies)."""
    return changes.dropDuplicates(["change_id"])


def _base_candidates(latest: DataFrame) -> DataFrame:
    return latest.select(
        KEY,
        F.lit(0).alias("_rank_source"),
        utc_timestamp("last_modified").alias("_ts"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit(False).alias("is_deleted"),
        *STATE_VALUES,
    )


def _change_candidates(changes: DataFrame) -> DataFrame:
    action = normalized_action()
    return (
        changes.where(usable_point_id(KEY) & action.isin("upsert", "delete"))
        .select(
            KEY,
            F.lit(1).alias("_rank_source"),
            F.col("last_modified").alias("_ts"),
            F.col("change_id").cast("long").alias("change_id"),
            (action == "delete").alias("is_deleted"),
            *STATE_VALUES,
        )
    )


# Fields of a state candidate in winning order: source (change over base),
# event time, change id, then the values.
STATE_ORDER = ("_rank_source", "_ts", "change_id", "is_deleted", *STATE_VALUES)


def merge_state(candidates: DataFrame) -> DataFrame:
    """Reduce state candidates to one winner per point: any change beats the
    base record; among changes the latest ``last_modified`` then the greatest
    ``change_id`` wins. Deleted winners are kept as tombstones."""
    win = (
        candidates.groupBy(KEY)
        .agg(F.max(F.struct(*[F.col(c) for c in STATE_ORDER])).alias("_w"))
    )
    return win.select(KEY, *[F.col(f"_w.{c}").alias(c) for c in STATE_ORDER])


def state_view(merged: DataFrame) -> DataFrame:
    """Current-state rows: tombstones dropped, ``source`` named."""
    return merged.where(~F.col("is_deleted")).select(
        KEY,
        *STATE_VALUES,
        F.col("_ts").alias("last_modified"),
        F.when(F.col("_rank_source") == 1, "change").otherwise("base").alias("source"),
    )


def upsert_point_updates(points: DataFrame, changes: DataFrame) -> DataFrame:
    """Current state of every point after applying the change deliveries."""
    candidates = _base_candidates(latest_record_per_point(points)).unionByName(
        _change_candidates(distinct_changes(changes))
    )
    return state_view(merge_state(candidates))


def audit_point_changes(points: DataFrame, changes: DataFrame) -> DataFrame:
    """What the change deliveries altered: a row for each field of a point
    that differs between the national feed and the current state, and one for
    each point added or removed.

    Both states come out of one aggregate per point, so the feed is read and
    shuffled once."""
    candidates = _base_candidates(latest_record_per_point(points)).unionByName(
        _change_candidates(distinct_changes(changes))
    )
    whole = F.struct(*[F.col(c) for c in STATE_ORDER])
    both = candidates.groupBy(KEY).agg(
        F.max(F.when(F.col("_rank_source") == 0, whole)).alias("old"), F.max(whole).alias("new")
    )
    was, gone = F.col("old").isNotNull(), F.col("new.is_deleted")

    def row(column: str, change: str, old, new):
        return F.struct(F.lit(column).alias("column_name"), F.lit(change).alias("change"),
                        old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))

    none = F.lit(None)
    fields = F.array(*[row(c, "modified", F.col(f"old.{c}"), F.col(f"new.{c}")) for c in STATE_VALUES])
    rows = (
        F.when(was & gone, F.array(row(KEY, "removed", F.col(KEY), none)))
        .when(~was & ~gone, F.array(row(KEY, "added", none, F.col(KEY))))
        .when(was, F.filter(fields, lambda x: ~x["old_value"].eqNullSafe(x["new_value"])))
    )
    return both.select(KEY, F.inline(rows))


def base_state_candidates(points: DataFrame) -> DataFrame:
    """State candidates from the national feed alone (merge input)."""
    return _base_candidates(latest_record_per_point(points))


def change_state_candidates(changes: DataFrame) -> DataFrame:
    """State candidates from change rows (merge input)."""
    return _change_candidates(distinct_changes(changes))


def ranking_after_updates(state: DataFrame) -> DataFrame:
    """Points per commune name over the current state, count descending."""
    return (
        state.groupBy("consolidated_commune")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("consolidated_commune"))
    )


def point_history_versions(
    points: DataFrame,
    changes: DataFrame,
    values: tuple[str, ...] = ("nom_operateur", "puissance_nominale", "coordonneesXY"),
) -> DataFrame:
    """Version history per point: its latest national record (if any) and
    each of its changes, numbered by ``last_modified`` (base first on ties,
    then ``change_id``), with validity intervals and the given ``values``.

    Numbering uses ``sequence_within_key``, so a point with millions of
    changes is spread over many tasks, a day of its changes each.
    """
    base = latest_record_per_point(points).select(
        KEY,
        F.lit(None).cast("long").alias("change_id"),
        utc_timestamp("last_modified").alias("valid_from"),
        F.lit(False).alias("is_deleted"),
        *values,
        F.lit(0).alias("_order"),
    )
    chg = (
        distinct_changes(changes)
        .where(usable_point_id(KEY))
        .select(
            KEY,
            F.col("change_id").cast("long").alias("change_id"),
            F.col("last_modified").alias("valid_from"),
            F.coalesce(normalized_action() == "delete", F.lit(False)).alias("is_deleted"),
            *values,
            F.lit(1).alias("_order"),
        )
    )
    versions = base.unionByName(chg)
    order = [F.asc_nulls_first("valid_from"), F.asc("_order"), F.asc_nulls_first("change_id")]
    numbered = sequence_within_key(versions, KEY, order, "valid_from")
    return numbered.select(
        KEY,
        F.col("seq").cast("int").alias("version"),
        "change_id",
        "valid_from",
        F.col("next_value").alias("valid_to"),
        "is_deleted",
        *values,
    )


def daily_change_summary(changes: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per UTC delivery day: distinct changes, rows, distinct points, distinct
    deletes and distinct late changes.

    Rows are first reduced to one per (day, change id), so the per-day
    distinct counts need no row expansion.
    """
    lag_us = F.unix_micros("received_at") - F.unix_micros("last_modified")
    per_change = changes.groupBy(utc_date("received_at").alias("day"), "change_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(normalized_action() == "delete").alias("_delete"),
        F.max(lag_us > F.lit(int(late_hours * 3_600_000_000))).alias("_late"),
        F.max(KEY).alias("_point"),
    )
    return per_change.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.sum("_rows").alias("n_rows"),
        F.countDistinct("_point").alias("n_points"),
        F.count_if(F.coalesce("_delete", F.lit(False))).alias("n_deletes"),
        F.count_if(F.coalesce("_late", F.lit(False))).alias("n_late"),
    )


def changes_as_national_rows(
    changes: DataFrame, national_columns: list[str], run_date: dt.date | str | None = None
) -> DataFrame:
    """Upsert changes (one per change id) shaped as national bronze rows:
    columns the change lacks are NULL, ``last_modified`` is ISO text, and
    the partition columns follow the bronze rule."""
    run_date = resolve_run_date(run_date)
    ups = distinct_changes(changes).where(normalized_action() == "upsert")
    present = set(ups.columns)

    def value(c: str):
        if c == "last_modified":
            return iso_utc_text("last_modified").alias(c)
        if c in present:
            return F.col(c).cast("string").alias(c)
        return F.lit(None).cast("string").alias(c)

    return with_partition_columns(ups.select(*[value(c) for c in national_columns]), run_date)
