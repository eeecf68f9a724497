"""The station table on small made-up points."""

from __future__ import annotations

import datetime as dt

from borneflow.operators.analytics import station_table
from borneflow.plans import tables
from tests.conftest import data_root

COLUMNS = [
    "id_pdc_itinerance", "id_station_itinerance", "nom_station", "nom_operateur", "consolidated_commune", "last_modified",
    "consolidated_longitude", "consolidated_latitude", "puissance_nominale", "prise_type_combo_ccs", "date_mise_en_service",
]


def test_station_takes_names_from_its_newest_point(spark):
    rows = [
        ("B", "S", "late", None, "Lyon", "2024-05-02T00:00:00+00:00", "2.0", "48.0", "22000", "TRUE", "2021-02-30"),
        ("C", "S", "tie", "op", "Lyon", "2024-05-02T00:00:00+00:00", "4.0", "50.0", "7,5", "false", "2022-03-01"),
        ("A", "S", "old", "op", "Lyon", "2023-01-01T00:00:00+00:00", "9.0", None, "-1", None, "2021-03-01"),
        ("D", "T", None, None, None, None, None, None, None, None, "0001-01-01"),
        ("E", None, "none", None, None, None, "1.0", "1.0", "50", "1", None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))
    got = {r[0]: tuple(r)[1:] for r in station_table(df).collect()}
    assert got == {
        "S": ("late", None, "Lyon", 3.0, 49.0, 3, 29.5, 22.0, True, dt.date(2021, 3, 1)),
        "T": (None, None, None, None, None, 1, None, None, False, None),
    }


def test_published_stations_cover_every_station(spark):
    where = str(data_root() / "sf0.001")
    latest = tables.latest_record_per_point(spark, where)
    stations = tables.build_station_table(spark, where)
    ids = latest.where("id_station_itinerance is not null").select("id_station_itinerance").distinct()
    assert stations.count() == ids.count() > 0
    assert stations.exceptAll(station_table(latest)).isEmpty()
