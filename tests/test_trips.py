"""Charging stops on long trips against a plain search over all positions."""

from __future__ import annotations

import numpy as np

from borneflow.operators.trips import charging_stops_by_commune, within_reach
from tests.test_sites import km

COMMUNES = "code_insee string, longitude double, latitude double"
POINTS = "consolidated_longitude string, consolidated_latitude string, puissance_nominale string"


def plain_stops(fast, towns, start, leg):
    found, left, last, n = dict.fromkeys(towns), set(fast), [towns[start]] if start in towns else [], 0
    while last:
        for code, at in towns.items():
            if found[code] is None and any(km(at, p) <= leg for p in last):
                found[code] = n
        last = [p for p in left if any(km(p, q) <= leg for q in last)]
        left -= set(last)
        n += 1
    return found


def test_stops_match_plain_search(spark):
    # Made-up places; half of the fast points crowd around one town.
    draw = np.random.default_rng(8)
    fast = [(float(draw.uniform(0, 6)), float(draw.uniform(44, 49))) for _ in range(60)]
    fast += [(float(draw.normal(3, 0.05)), float(draw.normal(46, 0.05))) for _ in range(60)]
    towns = {f"{k:05}": (float(draw.uniform(-1, 8)), float(draw.uniform(43, 50))) for k in range(150)}
    rows = [(str(x), str(y), "50" if k % 2 else "150000") for k, (x, y) in enumerate(fast)] * 2
    # Slow points, and some without a place or power, are no stops.
    rows += [(str(x), str(y), "22") for x, y in towns.values()] + [("NaN", "46", "50"), (None, None, "50"), ("3", "46", None), ("1e999", "46", "50")]
    points = spark.createDataFrame(rows, POINTS)
    communes = spark.createDataFrame([(c, *at) for c, at in towns.items()], COMMUNES)
    for start, leg in (("00003", 70), ("00003", 110), ("none", 100)):
        found = {r.code_insee: r.n_stops for r in charging_stops_by_commune(points, communes, start, leg).collect()}
        assert found == plain_stops(fast, towns, start, leg)
    assert charging_stops_by_commune(points, communes.limit(0)).count() == 0
    alone = charging_stops_by_commune(points.limit(0), communes, "00003", 5000)
    assert {r.n_stops for r in alone.collect()} == {0}


def test_reach_equals_all_pairs(spark):
    draw = np.random.default_rng(9)
    sides = [[(f"{s}{k}", float(draw.uniform(2, 4)), float(draw.uniform(46, 48))) for k in range(600)] for s in "ab"]
    asked, targets = (spark.createDataFrame(rows, "place string, lon double, lat double") for rows in sides)
    for leg, some in ((5, 600), (100, 3), (60, 1)):
        found = sorted(r.place for r in within_reach(asked, targets.limit(some), leg * 1000.0).collect())
        ends = [r[1:] for r in targets.limit(some).collect()]
        assert found == sorted(a[0] for a in sides[0] if any(km(a[1:], t) <= leg for t in ends))
