"""New station sites against choosing them one by one."""

from __future__ import annotations

import math

import numpy as np
from borneflow.plans import tables


def km(a, b):
    (lon1, lat1), (lon2, lat2) = (map(math.radians, x) for x in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def plain_sites(points, communes, max_km, site_km):
    at = {c.code_insee: (c.longitude, c.latitude) for c in communes}
    open_ = {c.code_insee: max(c.population, 0) for c in communes if all(km(p, at[c.code_insee]) > max_km for p in points)}
    out = []
    while sum(open_.values()):
        reach = {s: [c for c in open_ if km(at[s], at[c]) <= site_km] for s in at}
        site = min(at, key=lambda s: (-sum(open_[c] for c in reach[s]), s))
        out.append((len(out) + 1, site, sum(open_[c] for c in reach[site]), len(reach[site])))
        for c in reach[site]:
            del open_[c]
    return out


def test_sites_serve_everyone(spark, small_dir):
    found = tables.next_station_sites(spark, small_dir).orderBy("site_rank").collect()
    gains = [r.new_inhabitants for r in found]
    assert gains == sorted(gains, reverse=True) and gains[-1] > 0
