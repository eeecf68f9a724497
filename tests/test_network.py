"""Daily point counts, the point registry and commune code repair on small
made-up rows."""

from __future__ import annotations

import datetime as dt

from borneflow.operators.analytics import active_points_by_day
from borneflow.operators.registry import point_registry

COMMUNES = "code_insee string, nom_commune string, code_postal string, code_departement string, longitude double, latitude double"
REFERENCE = [
    ("01001", "Ambérieu", "01500", "01", 5.0, 46.0),
    ("69001", "Lyon", "69000", "69", 4.8, 45.7),
    ("69002", "Saint  Jean", "69100", "69", 4.9, 45.8),
    ("69003", "saint jean", "69100", "69", 4.7, 45.6),
]


def utc(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)


def test_points_count_from_their_event_day(spark):
    versions = spark.createDataFrame(
        [
            ("01001", dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc), utc(2), False),  # moves to Lyon on day 2
            (" 69001", utc(2), utc(4, 0), False),
            ("69001", utc(4, 0), None, True),
            ("69001", utc(3), utc(3, 13), False),  # in being for an hour
            ("69001", utc(3, 13), None, True),
            ("01001", None, None, False),
            ("99999", utc(1), None, False),
            ("01001", utc(9), None, False),  # after the last delivery
        ],
        "code_insee_commune string, valid_from timestamp, valid_to timestamp, is_deleted boolean",
    )
    changes = spark.createDataFrame([(utc(1),), (utc(4),)], "received_at timestamp")
    communes = spark.createDataFrame(REFERENCE, COMMUNES)
    got = {(r.day.day, r.code_departement): (r.n_active, r.n_change)
           for r in active_points_by_day(versions, changes, communes).collect()}
    assert got == {
        (1, "01"): (1, None), (2, "01"): (0, -1), (3, "01"): (0, 0), (4, "01"): (0, 0),
        (1, "69"): (0, None), (2, "69"): (1, 1), (3, "69"): (1, 0), (4, "69"): (0, -1),
    }
    assert active_points_by_day(versions, changes.limit(0), communes).isEmpty()


def test_registry_prefers_the_city_record(spark):
    shared = ["id_pdc_itinerance", "id_station_itinerance", "nom_operateur", "date_mise_en_service", "coordonneesXY"]
    national = spark.createDataFrame(
        [
            ("fr1 ", "S1", "old", None, "[2.0, 48.0]", "22000", "Lyon", "69001", "2024-01-01T00:00:00+00:00"),
            ("FR1", "S1", "new", None, "[2.0, 48.0]", "22000", "Lyon", "69001", "2024-02-01T00:00:00+00:00"),
            ("FR2", "S2", "n", None, None, "7,4", "Paris", None, "2024-02-01T00:00:00+00:00"),
            ("FR3", "S3", "n", None, None, "7", "Paris", "75056", "2024-02-01T00:00:00+00:00"),
            ("Non Concerné", "S4", None, None, None, None, None, None, None),
            (" ", "S5", None, None, None, None, None, None, None),
            (None, "S6", None, None, None, None, None, None, None),
        ],
        ", ".join(f"{c} string" for c in [*shared, "puissance_nominale", "consolidated_commune",
                                          "code_insee_commune", "last_modified"]),
    )
    paris = spark.createDataFrame(
        [("fr2", "P2", "p", "2020-01-01", "[2.3,48.8]", 3.0, "2024-01-01"),
         ("FR2", "P2", "q", "2020-01-01", "[2.3,48.8]", 0.0, None)],
        ", ".join(f"{c} string" for c in shared) + ", puissance_nominale double, date_maj string",
    )
    got = {r.point_id: tuple(r)[1:] for r in point_registry(national, paris).collect()}
    assert got == {
        "FR1": ("national", "S1", "new", "Lyon", None, 22.0, 2.0, 48.0, 2, 0),
        "FR2": ("paris", "P2", "p", "Paris", "2020-01-01", 3.0, 2.3, 48.8, 1, 2),
    }
