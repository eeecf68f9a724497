"""Aggregations over the national feed, alone or placed in communes.

The commune reference is small and does not grow with the feed, so it is
broadcast after a row-count check (``bounded_broadcast``); beyond the bound
the same joins fall back to a shuffle. Grouped counts rely on Spark's
partial (map-side) aggregation, which absorbs hot keys such as Paris before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borneflow.functions.dates import strict_date, utc_date, utc_timestamp
from borneflow.functions.geo import lon_lat
from borneflow.functions.numbers import decimal_from_text, flag_is_true, installed_kw, power_kw
from borneflow.functions.text import name_key, operator_key, strip_edges
from borneflow.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast

def _n(alias: str = "n_rows"):
    return F.count(F.lit(1)).alias(alias)


def place_in_communes(
    points: DataFrame,
    communes: DataFrame,
    columns=("code_insee", "nom_commune", "code_departement"),
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of ``points`` whose trimmed ``code_insee_commune`` equals a
    commune code, with the requested commune columns added. Unmatched rows
    are left out."""
    ref = bounded_broadcast(communes.select(*columns), max_broadcast_rows)
    keyed = points.withColumn("_code", strip_edges("code_insee_commune"))
    return keyed.join(ref, F.col("_code") == ref["code_insee"], "inner").drop("_code")


def with_department(points: DataFrame, communes: DataFrame) -> DataFrame:
    """All rows of ``points`` with the ``department`` of their commune code,
    NULL where no commune has the code. A code listed for several departments
    gets the first of them."""
    first = communes.groupBy(F.col("code_insee").alias("_code")).agg(
        F.coalesce(F.min("code_departement"), F.lit("")).alias("department")
    )
    keyed = points.withColumn("_code", strip_edges("code_insee_commune"))
    return keyed.join(bounded_broadcast(first), "_code", "left").drop("_code")


def count_by_insee_code(points: DataFrame, communes: DataFrame) -> DataFrame:
    """Rows and distinct stations per matched commune code, with its name;
    ordered by rows descending then code."""
    placed = place_in_communes(points.select("code_insee_commune", "id_station_itinerance"),
                               communes, ("code_insee", "nom_commune"))
    return (
        placed.groupBy("code_insee", "nom_commune")
        .agg(_n(), F.countDistinct("id_station_itinerance").alias("n_stations"))
        .orderBy(F.desc("n_rows"), F.asc("code_insee"))
    )


def count_by_department(points: DataFrame, communes: DataFrame) -> DataFrame:
    """Rows, distinct stations and distinct matched communes per department."""
    placed = place_in_communes(points.select("code_insee_commune", "id_station_itinerance"),
                               communes, ("code_insee", "code_departement"))
    return placed.groupBy("code_departement").agg(
        _n(),
        F.countDistinct("id_station_itinerance").alias("n_stations"),
        F.countDistinct("code_insee").alias("n_communes"),
    )


def count_by_operator(points: DataFrame) -> DataFrame:
    """Rows and distinct stations per operator key (case and spacing folded)."""
    return (
        points.select(operator_key("nom_operateur").alias("operator_key"), "id_station_itinerance")
        .groupBy("operator_key")
        .agg(_n(), F.countDistinct("id_station_itinerance").alias("n_stations"))
    )


def top_operators_per_department(points: DataFrame, communes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` operators with most rows in each department (ties by key).

    Rows are first reduced to one count per (department, operator); the
    ranking window then only sees those small aggregates.
    """
    placed = place_in_communes(points.select("code_insee_commune", "nom_operateur"),
                               communes, ("code_insee", "code_departement"))
    counts = (
        placed.select("code_departement", operator_key("nom_operateur").alias("operator_key"))
        .where(F.col("operator_key").isNotNull())
        .groupBy("code_departement", "operator_key")
        .agg(_n())
    )
    w = Window.partitionBy("code_departement").orderBy(F.desc("n_rows"), F.asc("operator_key"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("code_departement", "rank", "operator_key", "n_rows")
    )


def station_point_mismatch(points: DataFrame) -> DataFrame:
    """Stations whose largest declared point count (digit text) is missing or
    differs from the number of distinct point ids listed."""
    declared = F.when(strip_edges("nbre_pdc").rlike(r"^\d+$"), strip_edges("nbre_pdc").try_cast("int"))
    return (
        points.where(F.col("id_station_itinerance").isNotNull())
        .groupBy("id_station_itinerance")
        .agg(F.max(declared).alias("declared"),
             F.countDistinct("id_pdc_itinerance").alias("n_listed"))
        .where(F.col("declared").isNull() | (F.col("declared") != F.col("n_listed")))
    )


def power_stats_by_commune(points: DataFrame, communes: DataFrame) -> DataFrame:
    """Count, min, max, mean and total of readable positive power per commune."""
    placed = place_in_communes(points.select("code_insee_commune", "puissance_nominale"),
                               communes, ("code_insee",))
    p = power_kw("puissance_nominale")
    return placed.groupBy("code_insee").agg(
        F.count(p).alias("n_with_power"),
        F.min(p).alias("min_kw"),
        F.max(p).alias("max_kw"),
        F.avg(p).alias("avg_kw"),
        F.sum(p).alias("sum_kw"),
    )


# Power classes: (name, lower bound, lower included, upper bound, upper included).
POWER_CLASSES = (
    ("up_to_7_4", 0.0, False, 7.4, True),
    ("up_to_22", 7.4, False, 22.0, True),
    ("up_to_50", 22.0, False, 50.0, False),
    ("up_to_150", 50.0, True, 150.0, False),
    ("from_150", 150.0, True, None, False),
)


def power_class_histogram(points: DataFrame) -> DataFrame:
    """Rows per power class, every class present (zero when empty), computed
    in one aggregation pass."""
    p = power_kw("puissance_nominale")
    aggs = []
    for name, lo, lo_in, hi, hi_in in POWER_CLASSES:
        cond = (p >= lo) if lo_in else (p > lo)
        if hi is not None:
            cond = cond & ((p <= hi) if hi_in else (p < hi))
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))
    aggs.append(F.count_if(p.isNull()).alias("unknown"))
    names = [c[0] for c in POWER_CLASSES] + ["unknown"]
    entries = [F.struct(F.lit(n).alias("power_class"), F.col(n).alias("n_rows")) for n in names]
    return points.agg(*aggs).select(F.inline(F.array(*entries)))


CONNECTORS = (
    ("n_type_2", "prise_type_2"),
    ("n_combo_ccs", "prise_type_combo_ccs"),
    ("n_chademo", "prise_type_chademo"),
    ("n_ef", "prise_type_ef"),
)


def connector_mix_by_department(points: DataFrame, communes: DataFrame) -> DataFrame:
    """Rows and rows with each connector flag true, per department."""
    cols = ["code_insee_commune"] + [c for _, c in CONNECTORS]
    placed = place_in_communes(points.select(*cols), communes, ("code_insee", "code_departement"))
    return placed.groupBy("code_departement").agg(
        _n(), *[F.count_if(flag_is_true(c)).alias(alias) for alias, c in CONNECTORS]
    )


def commissioning_by_month(latest: DataFrame) -> DataFrame:
    """Points commissioned per month and the running total over months.

    The running total is a window over the monthly aggregate, which holds one
    row per calendar month however large the feed is.
    """
    d = strict_date("date_mise_en_service")
    monthly = (
        latest.select(F.trunc(d, "month").alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(_n("n_new"))
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("n_cumulative", F.sum("n_new").over(w))


def yoy_commissioning_by_department(latest: DataFrame, communes: DataFrame) -> DataFrame:
    """Points commissioned per department and year against the year before."""
    placed = place_in_communes(latest.select("code_insee_commune", "date_mise_en_service"),
                               communes, ("code_insee", "code_departement"))
    yearly = (
        placed.select("code_departement", F.year(strict_date("date_mise_en_service")).alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("code_departement", "year")
        .agg(_n("n_new"))
    )
    prev = yearly.select(
        "code_departement", (F.col("year") + 1).alias("year"), F.col("n_new").alias("n_prev")
    )
    return (
        yearly.join(prev, ["code_departement", "year"], "left")
        .withColumn("growth", F.col("n_new") / F.col("n_prev") - 1)
        .select("code_departement", F.col("year").cast("int"), "n_new", "n_prev", "growth")
    )


def count_by_city_normalized(points: DataFrame) -> DataFrame:
    """Rows and distinct raw spellings per folded commune name."""
    return (
        points.select(name_key("consolidated_commune").alias("name_key"), "consolidated_commune")
        .groupBy("name_key")
        .agg(_n(), F.countDistinct("consolidated_commune").alias("n_spellings"))
    )


def commune_name_variants(points: DataFrame) -> DataFrame:
    """Every raw commune spelling with its folded key, row count and whether
    it is the main spelling of its key (most rows, ties to smaller text).
    The window runs over distinct spellings, not rows."""
    spellings = points.groupBy("consolidated_commune").agg(_n())
    keyed = spellings.withColumn("name_key", name_key("consolidated_commune"))
    w = Window.partitionBy("name_key").orderBy(F.desc("n_rows"), F.asc_nulls_last("consolidated_commune"))
    return keyed.withColumn("is_main", F.row_number().over(w) == 1).select(
        "consolidated_commune", "name_key", "n_rows", "is_main"
    )


def points_per_10k_inhabitants(points: DataFrame, communes: DataFrame) -> DataFrame:
    """Distinct usable point ids per 10,000 inhabitants, for every department
    of the reference (departments without points get 0)."""
    placed = place_in_communes(points.select("code_insee_commune", "id_pdc_itinerance"),
                               communes, ("code_insee", "code_departement"))
    pts = (
        placed.where(F.col("id_pdc_itinerance") != F.lit("Non concerné"))
        .groupBy("code_departement")
        .agg(F.countDistinct("id_pdc_itinerance").alias("n_points"))
    )
    pop = communes.groupBy("code_departement").agg(F.sum("population").cast("long").alias("population"))
    return (
        pop.join(pts, "code_departement", "left")
        .withColumn("n_points", F.coalesce("n_points", F.lit(0)).cast("long"))
        .withColumn("per_10k", F.col("n_points") * 10000.0 / F.col("population"))
        .select("code_departement", "n_points", "population", "per_10k")
    )


def check_insee_codes(points: DataFrame, communes: DataFrame) -> DataFrame:
    """Each distinct raw commune code with its status against the reference
    ('missing', 'valid', 'postal_code' or 'unknown') and its row count.

    Codes are reduced to distinct values before they meet the reference."""
    codes = points.groupBy("code_insee_commune").agg(_n())
    valid = bounded_broadcast(communes.select(F.col("code_insee").alias("_valid")).distinct())
    postal = bounded_broadcast(communes.select(F.col("code_postal").alias("_postal")).distinct())
    trimmed = strip_edges("code_insee_commune")
    joined = (
        codes.withColumn("_t", trimmed)
        .join(valid, F.col("_t") == F.col("_valid"), "left")
        .join(postal, F.col("_t") == F.col("_postal"), "left")
    )
    status = (
        F.when(F.col("code_insee_commune").isNull() | (F.col("_t") == ""), "missing")
        .when(F.col("_valid").isNotNull(), "valid")
        .when(F.col("_postal").isNotNull(), "postal_code")
        .otherwise("unknown")
    )
    return joined.select("code_insee_commune", status.alias("status"), "n_rows")


def paris_district_status(paris: DataFrame) -> DataFrame:
    """Paris-feed rows and total power per district and folded status."""
    status = F.lower(strip_edges("statut_pdc"))
    return paris.groupBy("arrondissement", status.alias("status")).agg(
        _n(), F.sum("puissance_nominale").alias("total_kw")
    )


def coverage_grid_density(points: DataFrame, cell_degrees: float = 0.1) -> DataFrame:
    """Rows and distinct stations per longitude/latitude grid cell. Cells
    whose number is beyond the range of an integer are left out."""
    lon, lat = lon_lat("coordonneesXY")
    scale = 1.0 / cell_degrees
    cells = points.select(
        F.floor(lon * scale).try_cast("int").alias("cell_x"),
        F.floor(lat * scale).try_cast("int").alias("cell_y"),
        "id_station_itinerance",
    ).where(F.col("cell_x").isNotNull() & F.col("cell_y").isNotNull())
    return cells.groupBy("cell_x", "cell_y").agg(
        _n(), F.countDistinct("id_station_itinerance").alias("n_stations")
    )


def power_unit_suspects(national: DataFrame, paris: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Rows of either feed whose power looks written in watts (>= threshold)."""
    n = national.select(
        F.lit("national").alias("feed"), "id_pdc_itinerance",
        power_kw("puissance_nominale", positive=False).alias("power_kw"),
    )
    p = paris.select(
        F.lit("paris").alias("feed"), "id_pdc_itinerance",
        F.col("puissance_nominale").cast("double").alias("power_kw"),
    )
    both = n.unionByName(p).where(F.col("power_kw") >= threshold)
    return both.withColumn("kw_if_watts", F.col("power_kw") / 1000.0)


def looks_swapped(lon: Column, lat: Column) -> Column:
    """Whether the pair would lie in mainland France the other way round."""
    return lon.between(41.0, 51.5) & lat.between(-5.5, 10.0)


def flag_swapped_coordinates(points: DataFrame) -> DataFrame:
    """Rows whose parsed (lon, lat) look like (lat, lon) for mainland France,
    with the corrected pair."""
    lon, lat = lon_lat("coordonneesXY")
    parsed = points.select("id_pdc_itinerance", "coordonneesXY", lon.alias("lon"), lat.alias("lat"))
    return parsed.where(looks_swapped(F.col("lon"), F.col("lat"))).select(
        "id_pdc_itinerance", "coordonneesXY", "lon", "lat",
        F.col("lat").alias("fixed_lon"), F.col("lon").alias("fixed_lat"),
    )


def capacity_by_department(latest: DataFrame, communes: DataFrame, fast_kw: float = 50.0) -> DataFrame:
    """Charging capacity per department over the latest record of each
    point: points, points with a readable positive power, total and mean kW,
    fast points (power >= ``fast_kw``) and their share of powered points."""
    placed = place_in_communes(latest.select("code_insee_commune", "puissance_nominale"),
                               communes, ("code_insee", "code_departement"))
    p = power_kw("puissance_nominale")
    return (
        placed.groupBy("code_departement")
        .agg(
            _n("n_points"),
            F.count(p).alias("n_with_power"),
            F.sum(p).alias("total_kw"),
            F.avg(p).alias("avg_kw"),
            F.count_if(F.coalesce(p >= fast_kw, F.lit(False))).alias("n_fast"),
        )
        .withColumn("fast_share", F.col("n_fast") / F.col("n_with_power"))
    )


def stale_points_by_operator(latest: DataFrame, as_of, max_age_days: int = 365) -> DataFrame:
    """Per operator key, points whose latest record was last modified more
    than ``max_age_days`` before ``as_of`` (a date), their share, and the
    oldest modification time. The cutoff is counted from midnight UTC."""
    from borneflow.functions.dates import utc_timestamp

    ts = utc_timestamp("last_modified")
    midnight_utc = F.lit(f"{as_of.isoformat()}T00:00:00+00:00").cast("timestamp")
    cutoff = midnight_utc - F.make_dt_interval(days=F.lit(max_age_days))
    return (
        latest.select(operator_key("nom_operateur").alias("operator_key"), ts.alias("ts"))
        .groupBy("operator_key")
        .agg(
            _n("n_points"),
            F.count_if(F.coalesce(F.col("ts") < cutoff, F.lit(False))).alias("n_stale"),
            F.min("ts").alias("oldest_modified"),
        )
        .withColumn("stale_share", F.col("n_stale") / F.col("n_points"))
    )


def active_points_by_day(versions: DataFrame, changes: DataFrame, communes: DataFrame) -> DataFrame:
    """Charging points in being at the end of each UTC day, per department,
    and the difference to the day before (NULL on the first day).

    The days run from the first delivery in ``changes`` to the last one.
    ``versions`` is the history of the points with ``code_insee_commune``. A
    version adds its point on the day it starts and takes it away on the day
    the next one starts, so that sums of these steps give the counts, however
    many versions a point has and however late they arrived."""
    alive = versions.where(F.col("valid_from").isNotNull() & ~F.col("is_deleted")).select(
        "code_insee_commune", "valid_from", "valid_to"
    )
    received = utc_date("received_at")
    days = F.broadcast(changes.agg(F.min(received).alias("first"), F.max(received).alias("last")))

    def step(at: str, change: int):
        return F.struct(utc_date(at).alias("at"), F.lit(change).alias("step"))

    steps = (
        place_in_communes(alive, communes, ("code_insee", "code_departement"))
        .select("code_departement", F.inline(F.array(step("valid_from", 1), step("valid_to", -1))))
        .crossJoin(days)
        .where(F.col("at") <= F.col("last"))
        .groupBy("code_departement", F.greatest("at", "first").alias("day"))
        .agg(F.sum("step").alias("_change"))
    )
    calendar = communes.select("code_departement").distinct().crossJoin(days).select(
        "code_departement", "first", F.explode(F.sequence("first", "last")).alias("day")
    )
    change = F.coalesce("_change", F.lit(0))
    so_far = Window.partitionBy("code_departement").orderBy("day")
    return calendar.join(steps, ["code_departement", "day"], "left").select(
        "day", "code_departement", F.sum(change).over(so_far).alias("n_active"),
        F.when(F.col("day") > F.col("first"), change).alias("n_change"),
    )


def operator_power_capacity_by_department(state: DataFrame, communes: DataFrame) -> DataFrame:
    """Installed power per department and operator over the current state of
    the points. Unnamed operators form the NULL group; points matching no
    commune are left out."""
    placed = place_in_communes(state.select("code_insee_commune", "nom_operateur", "puissance_nominale"),
                               communes, ("code_insee", "code_departement"))
    kw = installed_kw("puissance_nominale")
    return placed.groupBy("code_departement", operator_key("nom_operateur").alias("operator_key")).agg(
        _n("n_points"), F.count(kw).alias("n_with_power"), F.sum(kw).alias("total_kw"), F.avg(kw).alias("avg_kw")
    )


# The first amount in euros per kWh: '0,30 €/kWh', '0.45 EUR /kWh'.
PRICE_PER_KWH = r"(?i)([0-9]+(?:[.,][0-9]+)?)\s*(?:€|EUR)\s*/kWh"


def energy_price_by_operator(latest: DataFrame) -> DataFrame:
    """Lowest, median and highest price per kWh that each operator's tariffs
    name, over the latest record of each point. The median is exact; its
    buffer holds distinct prices, not points."""
    text = F.translate(F.regexp_extract("tarification", PRICE_PER_KWH, 1), ",", ".")
    price = text.try_cast("double")
    return (
        latest.select(operator_key("nom_operateur").alias("operator_key"), price.alias("price"))
        .groupBy("operator_key")
        .agg(
            _n("n_points"),
            F.count("price").alias("n_priced"),
            F.min("price").alias("min_price"),
            F.median("price").alias("median_price"),
            F.max("price").alias("max_price"),
        )
    )


def station_table(latest: DataFrame) -> DataFrame:
    """One row per station over the latest record of each point: name,
    operator and commune of its most recently modified point (ties to the
    smallest point id), mean position, equipment and first opening date.

    Points without a station id are left out. Everything is one grouped
    aggregate, combined before the shuffle.
    """
    changed = utc_timestamp("last_modified")
    named = ["nom_station", "nom_operateur", "consolidated_commune"]
    newest = F.struct(
        changed.isNull().alias("undated"), (-F.unix_micros(changed)).alias("age"), "id_pdc_itinerance", *named
    )
    lon, lat = decimal_from_text("consolidated_longitude"), decimal_from_text("consolidated_latitude")
    placed = (F.abs(lon) < float("inf")) & (F.abs(lat) < float("inf"))
    points = latest.where(F.col("id_station_itinerance").isNotNull()).select(
        "id_station_itinerance",
        newest.alias("newest"),
        F.when(placed, lon).alias("lon"),
        F.when(placed, lat).alias("lat"),
        installed_kw().alias("kw"),
        flag_is_true("prise_type_combo_ccs").alias("ccs"),
        strict_date("date_mise_en_service").alias("opened"),
    )
    stations = points.groupBy("id_station_itinerance").agg(
        F.min("newest").alias("newest"),
        F.avg("lon").alias("lon"),
        F.avg("lat").alias("lat"),
        F.count(F.lit(1)).alias("n_points"),
        F.sum("kw").alias("total_kw"),
        F.max("kw").alias("max_kw"),
        F.max("ccs").alias("has_ccs"),
        F.min("opened").alias("opened"),
    )
    return stations.select(
        "id_station_itinerance", *[F.col(f"newest.{c}").alias(c) for c in named],
        "lon", "lat", "n_points", "total_kw", "max_kw", "has_ccs", "opened",
    )
