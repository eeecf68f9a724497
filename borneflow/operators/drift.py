"""Fields whose values shift from one delivery to the next.

Each delivery leaves a summary per field: its counts and a quantile sketch.
Sketches merge, so a delivery is compared with everything before it without
reading that again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borneflow.functions.geo import lon_lat
from borneflow.functions.numbers import power_kw
from borneflow.operators.versions import distinct_changes, normalized_action

# Items a sketch keeps (its rank error is about 0.3%) and steps at which two are compared.
SKETCH_SIZE = 1_000
STEPS = 256


def field_values() -> dict[str, Column]:
    """The watched fields of a change, as numbers in the unit they are sent in."""
    lon, lat = lon_lat("coordonneesXY")
    delay = (F.unix_micros("received_at") - F.unix_micros("last_modified")) / 3.6e9
    return {"power": power_kw(positive=False), "lon": lon, "lat": lat, "delay_hours": delay}


def summarise_deliveries(changes: DataFrame) -> DataFrame:
    """One row per delivery and field over its distinct upserts: ``n_values``,
    ``n_missing`` (no finite number) and ``sketch``. Deliveries without
    upserts have empty ones."""
    wanted = F.coalesce(normalized_action() == "upsert", F.lit(False))
    named = F.array(*[F.struct(F.lit(k).alias("field"), F.when(wanted & (F.abs(v) < float("inf")), v).alias("value")) for k, v in field_values().items()])
    rows = distinct_changes(changes).select("delivery_file", wanted.alias("upsert"), F.inline(named))
    return rows.groupBy("delivery_file", "field").agg(
        F.count("value").alias("n_values"),
        F.count_if(F.col("upsert") & F.col("value").isNull()).alias("n_missing"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
    )


def delivery_drift(summaries: DataFrame) -> DataFrame:
    """Each field and delivery but the first with its counts and ``shift``, the
    greatest difference between the shares of values up to any number in this
    delivery and in all earlier ones (NULL when either has none)."""
    before = Window.partitionBy("field").orderBy("delivery_file").rowsBetween(Window.unboundedPreceding, -1)
    merged = summaries.withColumns(
        {"earlier": F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(before), "n_earlier": F.sum("n_values").over(before)}
    )
    ranks = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])
    both = (F.col("n_values") > 0) & (F.col("n_earlier") > 0)
    steps = merged.select(
        "delivery_file",
        "field",
        "n_values",
        "n_missing",
        "n_earlier",
        *[F.when(both, F.kll_sketch_get_quantile_double(s, ranks)).alias(n) for s, n in (("sketch", "a"), ("earlier", "b"))],
    )

    def upto(array: str, x: Column) -> Column:
        return F.size(F.filter(array, lambda y: y <= x))

    apart = F.transform(F.array_union("a", "b"), lambda x: F.abs(upto("a", x) - upto("b", x)))
    # The first delivery has nothing before it.
    return steps.where("n_earlier is not null").select("delivery_file", "field", "n_values", "n_missing", (F.array_max(apart) / STEPS).alias("shift"))
