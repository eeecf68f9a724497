"""Connected components and site clustering.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
every round is a grouped minimum and a join over the edge list, the number
of rounds grows with the logarithm of the graph size, and no node ever has
to hold its whole neighbourhood in one task beyond one aggregate per node.
The edge list is checkpointed every round to keep the plan short and to
survive lost executors.

Sites link charging points through shared station ids and through
positions within a distance. Shared keys become star edges to a key node
(never all pairs of the key's points), and points in one small grid cell are
linked to a cell node, so the edge count stays linear in the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borneflow.functions.geo import lon_lat
from borneflow.functions.text import usable_point_id
from borneflow.operators.spatial import links_within
from borneflow.session import checkpoint_root, materialize


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        sym.join(mins, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    hi = F.greatest("src", "dst")
    lo = F.least("src", "dst")
    oriented = edges.select(hi.alias("src"), lo.alias("dst")).where(F.col("src") != F.col("dst"))
    mins = oriented.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    moved = oriented.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = mins.select("src", F.col("m").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node of an undirected graph with the smallest node id of
    its component. ``edges`` has string columns ``src`` and ``dst``; the
    result has ``node`` and ``component``. Isolated nodes must appear as a
    self edge to be labelled."""
    checkpoint_root(edges.sparkSession)
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    current = materialize(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(current)))
        current = nxt
        # Converged when the edges form stars: every node has one edge, and
        # it points at a root (a node with no edge of its own).
        chained = nxt.join(nxt.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
        forked = nxt.groupBy("src").count().where(F.col("count") > 1)
        if chained.isEmpty() and forked.isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    return (
        nodes.join(current.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.coalesce("dst", "node").alias("component"))
    )


def site_clusters_connected(points: DataFrame, metres: float = 30.0) -> DataFrame:
    """Group charging points into sites: points linked by a shared station id
    or by positions within ``metres``, transitively. Returns each point id
    with ``site_id`` (smallest point id of its site) and ``site_size``."""
    lon, lat = lon_lat("coordonneesXY")
    rows = points.where(usable_point_id("id_pdc_itinerance")).select(
        F.concat(F.lit("p:"), "id_pdc_itinerance").alias("p"),
        "id_station_itinerance",
        lon.alias("lon"),
        lat.alias("lat"),
    )
    self_edges = rows.select(F.col("p").alias("src"), F.col("p").alias("dst"))
    station_edges = rows.where(F.col("id_station_itinerance").isNotNull()).select(
        F.col("p").alias("src"), F.concat(F.lit("s:"), "id_station_itinerance").alias("dst")
    )
    located = rows.where((F.abs("lon") < float("inf")) & (F.abs("lat") < float("inf")))
    cell, near = links_within(located, metres)
    cell_edges = located.select(F.col("p").alias("src"), F.concat(F.lit("x:"), cell).alias("dst"))
    near_edges = near.select(*[F.concat(F.lit("x:"), c).alias(c) for c in ("src", "dst")])
    edges = (
        self_edges.unionByName(station_edges).unionByName(cell_edges).unionByName(near_edges).distinct()
    )
    labels = connected_components(edges).where(F.col("node").startswith("p:"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("site_size"))
    return labels.join(sizes, "component").select(
        F.expr("substring(node, 3)").alias("id_pdc_itinerance"),
        F.expr("substring(component, 3)").alias("site_id"),
        "site_size",
    )
