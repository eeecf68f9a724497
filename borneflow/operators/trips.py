"""Long trips between fast chargers: how many charging stops lead to a place.

Stops spread from the start in rounds: each round finds the positions within
one leg of those reached last. Comparing all positions with each other would
grow with the square of their number, so whole grid cells are compared first.
Two cells whose farthest corners are within a leg settle all their positions
at once, two whose nearest corners are farther apart are left out, and only
pairs in between are cut into finer cells and at last into positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from borneflow.functions.geo import chord_for_distance, haversine, unit_vector
from borneflow.functions.numbers import decimal_from_text, installed_kw
from borneflow.operators.spatial import neighbour_cells
from borneflow.session import materialize

AXES = ("cx", "cy", "cz")
# A leg is as long as so many of the finest cells; each step cuts a cell's side in STEP.
STEP = 8
FINEST = STEP**2
# Rounding must not settle a pair of cells that lies right at the distance.
SLACK = 1e-9


def _cell(size: int) -> Column:
    """The cell that is ``size`` of the finest cells wide."""
    return F.struct(*[F.floor(F.col(a) / size).alias(a) for a in AXES])


def _gaps(extra: int) -> Column:
    """Squared distance of the cells ``q`` and ``t`` in cell sides: between
    their nearest corners (``extra`` -1) or their farthest (1)."""
    sides = [F.greatest(F.abs(F.col(f"q.{a}") - F.col(f"t.{a}")) + extra, F.lit(0)) for a in AXES]
    return sum((s * s for s in sides[1:]), sides[0] * sides[0])


def within_reach(asked: DataFrame, targets: DataFrame, metres: float) -> DataFrame:
    """The ``place`` of every row of ``asked`` that has a row of ``targets``
    within ``metres``, once each. Both have ``lon`` and ``lat``, and
    ``place``, which is unique in ``asked``."""
    side = chord_for_distance(metres) * (1 + SLACK) / FINEST

    def placed(df: DataFrame) -> DataFrame:
        cells = {a: F.floor(v / side) for a, v in zip(AXES, unit_vector("lon", "lat"), strict=True)}
        return df.select("place", "lon", "lat").withColumns(cells)

    asked, targets = placed(asked), placed(targets)
    # Positions within a leg lie in neighbouring cells of its length.
    near = neighbour_cells(targets.select(_cell(FINEST).alias("t")).distinct().select("t", "t.*"))
    pairs = near.select("t", F.struct(*AXES).alias("q")).join(asked.select(_cell(FINEST).alias("q")).distinct(), "q")
    found = []
    size = FINEST
    while size > 1:
        inner = size // STEP
        q_cells = asked.select(_cell(size).alias("q"), _cell(inner).alias("q_in")).distinct()
        t_cells = targets.select(_cell(size).alias("t"), _cell(inner).alias("t_in")).distinct()
        size = inner
        leg = (FINEST / size) ** 2
        pairs = pairs.join(q_cells, "q").join(t_cells, "t").select(F.col("q_in").alias("q"), F.col("t_in").alias("t"))
        pairs = pairs.where(_gaps(-1) <= leg)
        # A cell has a bounded number of cells around it, however many rows they hold.
        settled = F.max(_gaps(1) <= leg * (1 - 4 * SLACK)).over(Window.partitionBy("q"))
        pairs = pairs.withColumn("settled", settled)
        found.append(asked.join(pairs.where("settled").select("q").distinct(), _cell(size) == F.col("q"), "left_semi").select("place"))
        pairs = pairs.where("not settled").select("q", "t")
    ends = targets.select(_cell(1).alias("t"), F.col("lon").alias("t_lon"), F.col("lat").alias("t_lat"))
    close = haversine("lon", "lat", "t_lon", "t_lat") <= F.lit(metres)
    met = pairs.join(asked.withColumn("q", _cell(1)), "q").join(ends, "t").where(close)
    for part in found:
        met = met.select("place").unionByName(part)
    return met.select("place").distinct()


def charging_stops_by_commune(
    points: DataFrame, communes: DataFrame, start: str = "75056", range_km: float = 100.0, min_kw: float = 50.0
) -> DataFrame:
    """For every commune, the fewest charging stops on the way from the
    commune ``start`` (``n_stops``).

    The car leaves fully charged, drives legs of at most ``range_km`` as the
    crow flies and recharges at points of ``min_kw`` or more. ``n_stops`` is 0
    within the first leg, and NULL for communes that can't be reached or when
    ``start`` isn't among the communes. Points without a readable power or
    position are no stops. The number of rounds is the number of stops to the
    farthest point; rows that share a position count as one.
    """
    fast = points.select(
        decimal_from_text("consolidated_longitude").alias("lon"),
        decimal_from_text("consolidated_latitude").alias("lat"),
        installed_kw(F.col("puissance_nominale").cast("string")).alias("kw"),
    ).where((F.col("kw") >= min_kw) & (F.abs("lon") < float("inf")) & (F.abs("lat") < float("inf")))
    towns = communes.select("code_insee", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    stops = fast.select("lon", "lat", F.lit(True).alias("is_stop")).distinct()
    places = stops.unionByName(towns.select("lon", "lat", F.lit(False).alias("is_stop"))).groupBy("lon", "lat").agg(F.max("is_stop").alias("is_stop"))
    place = F.concat_ws(",", F.col("lon").cast("string"), F.col("lat").cast("string"))
    state = materialize(places.select(place.alias("place"), "lon", "lat", "is_stop", F.lit(None).cast("int").alias("n_stops")))
    last, n = towns.where(F.col("code_insee") == start).withColumn("place", place), 0
    while not last.isEmpty():
        reached = within_reach(state.where("n_stops is null"), last, range_km * 1000.0)
        now = F.when(F.col("hit"), F.lit(n)).otherwise(F.col("n_stops"))
        state = materialize(state.join(reached.withColumn("hit", F.lit(True)), "place", "left").withColumn("n_stops", now).drop("hit"))
        last = state.where((F.col("n_stops") == n) & F.col("is_stop"))
        n += 1
    return towns.withColumn("place", place).join(state.select("place", "n_stops"), "place", "left").select("code_insee", "n_stops")
