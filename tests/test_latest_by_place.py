"""Latest records grouped by place: the same records as without grouping."""

from __future__ import annotations

from pyspark.sql import functions as F

from borneflow.operators import analytics as A
from borneflow.operators import versions as V


def test_latest_records_by_place(spark):
    """Made-up points: P1 moves, P2 stays, P3's last and P4's only row name no
    commune, P5 has more rows than a part."""
    rows = [
        ("P1", "01001", "2025-01-01"), ("P1", "02001", "2025-01-02"), ("P2", " 01001", "2025-01-01"),
        ("P2", "01002", "2025-01-03"), ("P3", "01001", "2025-01-01"), ("P3", "nowhere", "2025-01-02"),
        ("P4", None, "2025-01-01"), ("P6", "99001", "2025-01-01"), (None, "01001", "2025-01-01"),
        *[("P5", "02001", f"2025-01-{d:02}") for d in range(1, 20)],
        *[(f"Q{n}", "01002", None) for n in range(50)],
    ]
    points = spark.createDataFrame(rows, "id_pdc_itinerance string, code_insee_commune string, last_modified string")
    communes = spark.createDataFrame(
        [("01001", "01"), ("01002", "01"), ("02001", "02"), ("02001", "03"), ("99001", None)],
        "code_insee string, code_departement string",
    )
    wanted = ("code_insee", "code_departement")
    expected = A.place_in_communes(V.latest_record_per_point(points).drop("n_versions"), communes, wanted)
    for size in (10, 1000):
        latest = V.latest_record_by_place(A.with_department(points.repartition(7), communes), "department", size)
        got = A.place_in_communes(latest.drop("department"), communes, wanted)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    # One task has all the points that stay in a department of one part.
    tasks = latest.where("id_pdc_itinerance LIKE 'Q%'").select(F.spark_partition_id()).distinct()
    assert tasks.count() == 1
