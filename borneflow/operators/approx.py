"""Bounded-memory estimates and repeatable sampling.

The sketches are Spark's own aggregate functions: HyperLogLog++ for distinct
counts and the Greenwald-Khanna summary for quantiles. Both merge partial
states across tasks, so memory per group stays fixed whatever the group's
size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borneflow.functions.numbers import power_kw
from borneflow.functions.text import operator_key
from borneflow.operators.analytics import place_in_communes


def approx_distinct_points_by_commune(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL point ids per exact commune name.

    HyperLogLog++ with relative standard deviation ``rsd``.
    """
    return points.groupBy("consolidated_commune").agg(
        F.approx_count_distinct("id_pdc_itinerance", rsd).alias("n_points_approx")
    )


def approx_power_quantiles(points: DataFrame, communes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of positive power per department,
    with the exact number of values. The rank error is at most
    ``n / accuracy``."""
    placed = place_in_communes(points.select("code_insee_commune", "puissance_nominale"),
                               communes, ("code_insee", "code_departement"))
    p = power_kw("puissance_nominale")
    return (
        placed.select("code_departement", p.alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("code_departement")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.percentile_approx("p", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q"),
        )
        .select("code_departement", "n_values",
                F.col("q")[0].alias("p50_kw"), F.col("q")[1].alias("p90_kw"))
    )


def approx_top_operators(points: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` operator keys with the most rows, NULL names as one key.

    A frequent-items sketch keeps at most ``tracked`` counters per task,
    however many operators there are; counts are off by less than
    ``4 / tracked`` of all rows.
    """
    # The sketch leaves out NULL, so names get a mark and NULL is the bare mark.
    marked = points.select(F.concat(F.lit("="), F.coalesce(operator_key("nom_operateur"), F.lit(""))).alias("item"))
    # More than k items are read off, so that ties are broken by name.
    top = marked.agg(F.expr(f"approx_top_k(item, {10 * k}, {tracked})").alias("top")).select(F.explode("top").alias("t"))
    name = F.expr("nullif(substring(t.item, 2), '')")
    return (
        top.select(name.alias("operator_key"), F.col("t.count").alias("n_rows_approx"))
        .orderBy(F.desc("n_rows_approx"), F.asc_nulls_last("operator_key"))
        .limit(k)
    )


def sample_points_by_department(
    points: DataFrame, communes: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Keep each row placed in a commune with probability ``fraction``,
    adding its department.

    Each row is kept on its own, identical rows included: the decision hashes
    the seed with the row's file and place in it. It does not depend on how
    the input is split into tasks. ``points`` must be read from Parquet files.
    """
    cols = points.columns
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    # The decision is taken before the join, which then only sees the sampled rows.
    kept = points.where(F.pmod(place, F.lit(1_000_000)) < F.lit(int(round(fraction * 1_000_000))))
    placed = place_in_communes(kept, communes, ("code_insee", "code_departement"))
    return placed.select(*cols, "code_departement")
