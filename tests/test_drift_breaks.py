"""Shifts between deliveries and changes of pace against trying everything."""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np

from borneflow.operators.breaks import commissioning_breaks, steady_stretches
from borneflow.operators.drift import delivery_drift, field_values, summarise_deliveries
from borneflow.operators.versions import latest_record_per_point, normalized_action
from borneflow.plans import tables


def shift(new, old):
    new, old = sorted(new), sorted(old)
    return max(abs(bisect.bisect_right(new, x) / len(new) - bisect.bisect_right(old, x) / len(old)) for x in {*new, *old})


def test_shifts_match_all_values(spark, mid_dir):
    changes = tables.changes(spark, mid_dir)
    upserts = changes.dropDuplicates(["change_id"]).where(normalized_action() == "upsert")
    rows = upserts.select("delivery_file", *[v.alias(k) for k, v in field_values().items()]).collect()
    names = sorted(r.delivery_file for r in changes.select("delivery_file").distinct().collect())
    held = defaultdict(list)
    missing = Counter()
    for r in rows:
        for field in field_values():
            if r[field] is None or math.isinf(r[field]):
                missing[r.delivery_file, field] += 1
            else:
                held[r.delivery_file, field].append(r[field])
    found = {(r.delivery_file, r.field): r for r in delivery_drift(summarise_deliveries(changes.unionByName(changes))).collect()}
    assert set(found) == set(itertools.product(names[1:], field_values()))
    for (name, field), r in found.items():
        earlier = [x for n in names if n < name for x in held[n, field]]
        assert (r.n_values, r.n_missing) == (len(held[name, field]), missing[name, field])
        assert r["shift"] is None if not (earlier and r.n_values) else abs(r["shift"] - shift(held[name, field], earlier)) <= 0.02


def test_watts_are_reported(spark):
    # Made-up deliveries: the last one sends watts.
    rows = [(f"d{k}", 100 * k + i, "upsert", str((i % 7 + 1) * (3700 if k == 3 else 3.7))) for k in range(4) for i in range(60)] + [("d4", 999, "delete", None)]
    changes = spark.createDataFrame(rows, "delivery_file string, change_id long, action string, puissance_nominale string")
    changes = changes.selectExpr("*", "'[2.3, 48.8]' as coordonneesXY", "timestamp'2025-06-20' as received_at", "timestamp'2025-06-19' as last_modified")
    found = {(r.delivery_file, r.field): r["shift"] for r in delivery_drift(summarise_deliveries(changes)).collect()}
    assert found["d3", "power"] == 1.0 and found["d4", "power"] is None
    assert max(v for k, v in found.items() if k[0] in ("d1", "d2") or k == ("d3", "lon")) <= 0.01


def brute_stretches(counts, shortest):
    n = len(counts)
    penalty = math.log(n) * sum((b - a) ** 2 for a, b in itertools.pairwise(counts)) / (n - 1)

    def spread(part):
        return sum(Fraction(c) ** 2 for c in part) - Fraction(sum(part)) ** 2 / len(part)

    ways = []
    for k in range(n // shortest):
        for breaks in itertools.combinations(range(1, n), k):
            edges = [0, *breaks, n]
            if all(b - a >= shortest for a, b in itertools.pairwise(edges)):
                ways.append((float(sum(spread(counts[a:b]) for a, b in itertools.pairwise(edges))) + (k + 1) * penalty, k + 1, edges[:-1]))
    least = min(w[0] for w in ways)
    return min(w[1:] for w in ways if w[0] <= least + 1e-9)[1]


def test_stretches_match_exhaustive_search():
    draw = np.random.default_rng(3)
    for _ in range(150):
        level = np.repeat(draw.integers(0, 30, 4), 4)[: int(draw.integers(6, 15))]
        counts = (level + draw.integers(0, 3, len(level))).tolist()
        assert steady_stretches(counts, 3) == brute_stretches(counts, 3)
    assert steady_stretches([0] * 40) == [0]
    assert steady_stretches([1, 9, 1], 12) == [0]


def test_breaks_cover_every_month_and_point(spark, mid_dir):
    latest, communes = latest_record_per_point(tables.national(spark, mid_dir)), tables.communes(spark, mid_dir)
    found = defaultdict(list)
    for r in commissioning_breaks(latest, communes).collect():
        found[r.code_departement].append(r)
    assert set(found) == {r[0] for r in communes.select("code_departement").distinct().collect()}
    for rows in found.values():
        months = [(r.from_month.year * 12 + r.from_month.month, r.to_month.year * 12 + r.to_month.month) for r in sorted(rows, key=lambda r: r.from_month)]
        assert months[0][0] == 2014 * 12 + 1 and months[-1][1] == 2025 * 12 + 5
        assert all(b - a >= 11 for a, b in months) and all(a[1] + 1 == b[0] for a, b in itertools.pairwise(months))
        assert all(abs(r.per_month * (b - a + 1) - r.n_points) < 1e-6 for r, (a, b) in zip(sorted(rows, key=lambda r: r.from_month), months, strict=True))
