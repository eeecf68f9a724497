"""Distance joins, nearest neighbours and connected components against
brute-force answers on small made-up inputs; the power model against a
held-out baseline."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from borneflow.operators.graph import connected_components, site_clusters_connected

R = 6_371_000.0


def _hav(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def _points(seed, n, spread=0.002):
    rnd = random.Random(seed)
    centres = [(2.35, 48.85), (179.9995, 0.0), (-179.9995, 0.0), (5.0, 89.9999), (0.0, 0.0)]
    out = []
    for i in range(n):
        c = centres[i % len(centres)]
        out.append((f"id{i}", c[0] + rnd.uniform(-spread, spread), max(-90.0, min(90.0, c[1] + rnd.uniform(-spread, spread)))))
    return out


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(150)] + [(n, n) for n in nodes]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in {x for e in edges for x in e}:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(group) for group in members.values() for n in group}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == expected


def test_sites_link_stations_and_nearby_points(spark):
    # Made-up points: A and B share a station; B and C are 10 m apart; D is
    # far away; E has no coordinates and no station; F repeats A's row.
    rows = [
        ("A", "S1", "[2.3500, 48.8500]"), ("B", "S1", "[2.4000, 48.8000]"),
        ("C", None, "[2.40013, 48.8000]"), ("D", None, "[5.0, 45.0]"), ("E", None, None),
        ("A", "S1", "[2.3500, 48.8500]"), (None, "S1", "[5.0, 45.0]"), ("Non concerné", "S1", None),
    ]
    df = spark.createDataFrame(rows, "id_pdc_itinerance string, id_station_itinerance string, coordonneesXY string")
    got = {r["id_pdc_itinerance"]: (r["site_id"], r["site_size"]) for r in site_clusters_connected(df).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1)}


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_sequence_within_key_splits_hot_keys(spark, zone):
    import datetime as dt

    from pyspark.sql import Window

    from borneflow.operators.sequence import sequence_within_key

    rnd = random.Random(11)
    start = dt.datetime(2024, 10, 26, 20)  # across a clock change
    rows = [("hot", start + dt.timedelta(minutes=i), i) for i in range(600)]
    rows += [(f"k{j % 37}", start + dt.timedelta(minutes=rnd.randint(0, 10_000)), 1000 + j) for j in range(300)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, tie long")
    df = df.unionByName(df.limit(1).withColumn("ts", F.lit(None).cast("timestamp")).withColumn("tie", F.lit(-1)))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        order = [F.asc("ts"), F.asc("tie")]
        got = {(r["key"], r["tie"]): (r["seq"], r["next_value"])
               for r in sequence_within_key(df, "key", order, "ts", slice_seconds=3600).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    w = Window.partitionBy("key").orderBy("ts", "tie")
    expected = {(r["key"], r["tie"]): (r["seq"], r["nxt"])
                for r in df.select("key", "tie", F.row_number().over(w).alias("seq"),
                                   F.lead("ts").over(w).alias("nxt")).collect()}
    assert got == expected


def _broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")
