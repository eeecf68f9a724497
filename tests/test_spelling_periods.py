"""Typing slips and distinct points of periods against comparing everything."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np

from borneflow.operators.graph import connected_components
from borneflow.operators.periods import daily_points, weekly_overlap
from borneflow.operators.spelling import commune_spelling_clusters, slip_links
from borneflow.plans import tables


def one_slip(a, b):
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
        return len(off) == 1 or swapped
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_clusters(names):
    parent = {n: n for n in names}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    linked = set()
    for a, b in itertools.combinations(sorted(names), 2):
        if one_slip(a, b):
            linked |= {a, b}
            parent[max(root(a), root(b))] = min(root(a), root(b))
    out = defaultdict(set)
    for n in linked:
        out[root(n)].add(n)
    return sorted(map(sorted, out.values()))


def test_slips_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    names = {"".join(draw.choice(list("abé :"), int(draw.integers(1, 9)))) for _ in range(250)} | {"a", "b", "ab", "ba", "n:", "paris", "pairs", "praiss"}
    labels = connected_components(slip_links(spark.createDataFrame([(n,) for n in names], "name string"))).collect()
    found = defaultdict(list)
    for r in labels:
        if r.node.startswith("n:"):
            found[r.component].append(r.node[2:])
    assert sorted(map(sorted, found.values())) == brute_clusters(names)


def test_commune_names_are_clustered(spark):
    # Made-up rows: Lyon is misspelled in two ways, and Lyom only through Lyo.
    rows = ["Lyon"] * 3 + ["LYO ", "lyom", "Lyno", "Paris", "Pâris", None, "", "Nice"]
    points = spark.createDataFrame([(r,) for r in rows], "consolidated_commune string")
    communes = spark.createDataFrame([("Lyon",), ("Nice",)], "nom_commune string")
    found = {tuple(r) for r in commune_spelling_clusters(points, communes).collect()}
    assert found == {("lyon", "lyon", 3, True), ("lyo", "lyon", 1, False), ("lyom", "lyon", 1, False), ("lyno", "lyon", 1, False)}
    assert commune_spelling_clusters(points.limit(0), communes).count() == 0


def test_weeks_count_their_points(spark, mid_dir):
    changes = tables.changes(spark, mid_dir)
    weeks = defaultdict(set)
    for r in changes.selectExpr("date_format(to_utc_timestamp(received_at, current_timezone()), 'yyyy-MM-dd') as day", "id_pdc_itinerance as p").collect():
        if r.p is not None and r.p.lower() != "non concerné":
            day = dt.date.fromisoformat(r.day)
            weeks[day - dt.timedelta(days=day.weekday())].add(r.p)
    expected = {(a, b, len(weeks[a]), len(weeks[b]), len(weeks[a] & weeks[b]), len(weeks[a] | weeks[b])) for a, b in itertools.combinations(sorted(weeks), 2)}
    found = [tuple(r) for r in weekly_overlap(daily_points(changes)).collect()]
    # So few points are counted exactly; a coarser sketch stays near.
    assert set(found) == expected and len(found) == len(expected)
    exact = {e[:2]: e[2:] for e in expected}
    for r in weekly_overlap(daily_points(changes, 9)).collect():
        assert all(abs(a - b) <= 0.25 * exact[r[0], r[1]][3] for a, b in zip(tuple(r)[2:], exact[r[0], r[1]], strict=True))
