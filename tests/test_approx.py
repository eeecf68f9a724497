"""Estimates held to their error bounds against exact answers computed by
DuckDB, and the seeded sample held to its size bounds and repeatability."""

from __future__ import annotations

import math

import pytest

from borneflow.plans import tables
from tests.conftest import data_root, duck_over

FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    where = data_root() / name
    if not where.exists():
        pytest.skip(f"{where} is absent")
    return str(where)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_points_estimate_within_bounds(spark, folder):
    where = _folder(folder)
    exact = dict(duck_over(where).execute(
        "SELECT consolidated_commune, count(DISTINCT id_pdc_itinerance) FROM irve_points GROUP BY 1"
    ).fetchall())
    got = {r[0]: r[1] for r in tables.approx_distinct_points_by_commune(spark, where).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(got[k] - n) <= bound, (k, n, got[k])


@pytest.mark.parametrize("folder", FOLDERS)
def test_power_quantiles_within_rank_bounds(spark, folder):
    where = _folder(folder)
    con = duck_over(where)
    values = {}
    power = ("CASE WHEN regexp_matches(replace(trim(puissance_nominale), ',', '.'), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
             "THEN TRY_CAST(replace(trim(puissance_nominale), ',', '.') AS DOUBLE) END")
    for dept, p in con.execute(
        f"SELECT c.code_departement, {power} AS p FROM irve_points i JOIN communes c ON trim(i.code_insee_commune) = c.code_insee"
    ).fetchall():
        if p is not None and p > 0:
            values.setdefault(dept, []).append(p)
    got = {r["code_departement"]: r for r in tables.approx_power_quantiles(spark, where).collect()}
    assert set(got) == set(values)
    for dept, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[dept]
        assert row["n_values"] == n
        for q, col in ((0.5, "p50_kw"), (0.9, "p90_kw")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (dept, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_operators_within_bounds(spark, folder):
    where = _folder(folder)
    con = duck_over(where)
    exact = dict(con.execute(
        "SELECT NULLIF(lower(trim(regexp_replace(nom_operateur, '\\s+', ' ', 'g'))), '') AS k, count(*) "
        "FROM irve_points GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r["operator_key"]: r["n_rows_approx"] for r in tables.approx_top_operators(spark, where).collect()}
    assert len(got) == min(10, len(exact))
    for k, n in got.items():
        assert abs(n - exact[k]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    for k, n in exact.items():
        if n > tenth + 0.002 * total:
            assert k in got


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_size_and_repeatability(spark, folder):
    where = _folder(folder)
    placed = dict(duck_over(where).execute(
        "SELECT c.code_departement, count(*) FROM irve_points i JOIN communes c ON trim(i.code_insee_commune) = c.code_insee GROUP BY 1"
    ).fetchall())
    first = tables.sample_points_by_department(spark, where)
    rows = first.collect()
    per_dept = {}
    for r in rows:
        per_dept[r["code_departement"]] = per_dept.get(r["code_departement"], 0) + 1
    for dept, n in placed.items():
        kept = per_dept.get(dept, 0)
        assert abs(kept - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1, (dept, n, kept)
    again = sorted(map(tuple, tables.sample_points_by_department(spark, where).collect()), key=str)
    assert again == sorted(map(tuple, rows), key=str)
