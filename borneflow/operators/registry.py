"""One record per charging point out of two feeds that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borneflow.functions.dates import utc_timestamp
from borneflow.functions.geo import lon_lat
from borneflow.functions.numbers import installed_kw
from borneflow.functions.text import is_placeholder_id, strip_edges
from borneflow.operators.grouping import group_wide_rows
from borneflow.operators.merging import exclude_key_keep_nulls

FIELDS = ("source", "id_station_itinerance", "nom_operateur", "consolidated_commune", "date_mise_en_service",
          "power_kw", "lon", "lat")


def _latest_by_point(feed: DataFrame, latest: Column, source: str, commune: Column) -> DataFrame:
    """Per point id (edge spaces and case folded) the number of its rows and
    the published fields of its latest one; ties go to the greatest row
    comparing columns in table order, NULL lowest."""
    text = strip_edges("id_pdc_itinerance")
    rows = feed.where(text.isNotNull() & (text != "") & ~is_placeholder_id(text)).withColumn("point_id", F.upper(text))
    latest_row = F.max(F.struct(latest.alias("_latest"), *feed.columns)).alias("_best")
    best = group_wide_rows(rows, ["point_id"], latest_row, F.count(F.lit(1)).alias("_rows")).select("point_id", "_rows", "_best.*")
    lon, lat = lon_lat("coordonneesXY")
    record = best.withColumns({
        "source": F.lit(source),
        "consolidated_commune": commune,
        "power_kw": installed_kw(F.col("puissance_nominale").cast("string")),
        "lon": lon,
        "lat": lat,
    })
    return record.select("point_id", F.col("_rows").alias(f"n_{source}"), F.struct(*FIELDS).alias(f"_{source}"))


def point_registry(national: DataFrame, paris: DataFrame) -> DataFrame:
    """Merge the feeds into one record per charging point.

    The Paris record wins over the national one, and national rows of the
    commune code 75056 are left out. ``n_national`` and ``n_paris`` count the
    rows that each feed has for the point. Each feed is reduced to a row per
    point before the join."""
    outside = exclude_key_keep_nulls(national, "code_insee_commune", "75056")
    ours = _latest_by_point(outside, utc_timestamp("last_modified"), "national", F.col("consolidated_commune"))
    city = _latest_by_point(paris, F.col("date_maj"), "paris", F.lit("Paris"))
    merged = ours.join(city, "point_id", "full_outer").withColumn("_record", F.coalesce("_paris", "_national"))
    return merged.select(
        "point_id",
        "_record.*",
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_national", "n_paris")],
    )
