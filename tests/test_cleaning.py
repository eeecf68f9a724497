"""Edge cases of the row-level operators: placeholder dates, partition
dates, coordinates, casts and the merge rules, under ANSI on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borneflow.operators import cleaning as C
from borneflow.operators import merging as M

RUN = dt.date(2025, 6, 18)


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


DATE_CASES = [
    # text, after cleaning, partition date with cleaning, without cleaning
    ("2021-03-05", "2021-03-05", dt.date(2021, 3, 5), dt.date(2021, 3, 5)),
    ("2021-3-5", "2021-3-5", dt.date(2021, 3, 5), dt.date(2021, 3, 5)),
    ("2021-03-05 10:00:00", "2021-03-05 10:00:00", dt.date(2021, 3, 5), dt.date(2021, 3, 5)),
    (None, None, RUN, RUN),
    ("", None, RUN, None),
    ("0001-01-01", None, RUN, dt.date(1, 1, 1)),
    ("0000-00-00", None, RUN, None),
    ("0021-03-05", "0021-03-05", dt.date(21, 3, 5), dt.date(21, 3, 5)),
    ("2021-02-30", "2021-02-30", None, None),
    ("05/03/2021", "05/03/2021", None, None),
    (" 2021-03-05", " 2021-03-05", dt.date(2021, 3, 5), dt.date(2021, 3, 5)),
    (" 0001-01-01", " 0001-01-01", dt.date(1, 1, 1), dt.date(1, 1, 1)),
    ("inconnue", "inconnue", None, None),
]


def test_placeholder_dates_and_partition_dates(spark, ansi):
    df = spark.createDataFrame([(i, d[0]) for i, d in enumerate(DATE_CASES)],
                               "i int, date_mise_en_service string")
    cleaned = C.null_sentinel_dates(df)
    with_clean = C.derive_partition_date(cleaned, RUN).orderBy("i").collect()
    without = C.derive_partition_date(df, RUN).orderBy("i").collect()
    for case, a, b in zip(DATE_CASES, with_clean, without):
        assert a["date_mise_en_service"] == case[1], case
        assert a["partition_date"] == case[2], case
        assert b["partition_date"] == case[3], case


def test_null_sentinel_keeps_types_and_is_idempotent(spark):
    schema = "service_date date, ts timestamp, update_time double, is_date boolean, label string, other string"
    df = spark.createDataFrame(
        [(dt.date(1, 1, 1), dt.datetime(2020, 1, 1), 3.0, True, "0002-x", "0001-01-01")], schema
    )
    once = C.null_sentinel_dates(df)
    assert once.schema == df.schema
    row = once.first()
    assert row["service_date"] is None and row["ts"] is not None and row["update_time"] == 3.0
    assert row["is_date"] is True and row["label"] == "0002-x"
    assert row["other"] == "0001-01-01"
    assert C.null_sentinel_dates(once).collect() == once.collect()
    only = C.null_sentinel_dates(df, columns=["other"]).first()
    assert only["other"] is None and only["service_date"] == dt.date(1, 1, 1)


def test_date_like_columns_match_by_substring(spark):
    df = spark.createDataFrame([], "consolidated_commune string, DATE_MAJ string, uptime string, x string")
    assert C.date_like_columns(df) == ["consolidated_commune", "DATE_MAJ", "uptime"]


def test_partition_date_of_typed_columns(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 5, 1),), (None,)], T.StructType([T.StructField("date_mise_en_service", T.DateType())])
    )
    out = C.add_date_parts(C.derive_partition_date(df, RUN)).collect()
    assert [r["partition_date"] for r in out] == [dt.date(2020, 5, 1), RUN]
    assert (out[0]["year"], out[0]["month"], out[0]["day"]) == (2020, 5, 1)


COORD_CASES = [
    ("[2.35, 48.85]", 2.35, 48.85),
    ("[2.35,48.85]", 2.35, 48.85),
    ("[ -1.5 , 47.2 ]", -1.5, 47.2),
    ("48.85, 2.35", 48.85, 2.35),
    ("[2.35]", 2.35, None),
    ("[1, 2, 3]", 1.0, 2.0),
    ("[2,35, 48,85]", 2.0, 35.0),
    ("[a, b]", None, None),
    ("[2.35 ; 48.85]", None, None),
    ("", None, None),
    (None, None, None),
    ("[NaN, Infinity]", None, None),
]


def test_parse_coordinates(spark, ansi):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(COORD_CASES)], "i int, coordonneesXY string")
    out = C.parse_coordinates(df).orderBy("i").collect()
    for case, row in zip(COORD_CASES, out):
        assert (row["lon"], row["lat"]) == (case[1], case[2]), case
        assert row["coordonneesXY"] == case[0]
    swapped = C.parse_coordinates(df, lat_first=True).orderBy("i").first()
    assert (swapped["lon"], swapped["lat"]) == (48.85, 2.35)


def test_cast_to_schema_rules(spark, ansi):
    df = spark.createDataFrame(
        [("01053", "22.9", "7,4", " TRUE ", "x"), ("2A004", "3000000000", "n/a", "no", "y"),
         (" 75056", "-22", "22000", "maybe", "z")],
        "code string, n string, p string, flag string, keep string",
    )
    target = T.StructType([
        T.StructField("code", T.IntegerType()), T.StructField("n", T.IntegerType()),
        T.StructField("p", T.DoubleType()), T.StructField("flag", T.BooleanType()),
        T.StructField("absent", T.StringType()),
    ])
    out = M.cast_to_schema(df, target)
    assert [f.dataType for f in out.schema.fields][:4] == [T.IntegerType(), T.IntegerType(), T.DoubleType(), T.BooleanType()]
    rows = [tuple(r) for r in out.collect()]
    assert rows == [(1053, 22, None, True, "x"), (None, None, None, False, "y"), (75056, -22, 22000.0, None, "z")]


def test_date_to_integer_cast_gives_null(spark, ansi):
    df = spark.createDataFrame([(dt.date(2020, 1, 1),)], "d date")
    out = M.cast_to_schema(df, T.StructType([T.StructField("d", T.IntegerType())]))
    assert out.first()["d"] is None


def test_merge_rules(spark, ansi):
    national = spark.createDataFrame(
        [("a", "75056", "Paris", "1.5"), ("b", None, "Paris", "2"), ("c", " 75056", "X", "22.9"),
         ("d", "2A004", "Ajaccio", "n/a"), ("e", "01053", "Y", "3"), ("f", "75101", "Paris", "4")],
        "point_id string, code_insee_commune string, consolidated_commune string, power string",
    )
    local = spark.createDataFrame(
        [("f", 75056, 7.0, "in service"), ("g", 75101, None, None)],
        "point_id string, code_insee_commune int, power double, local_only string",
    )
    merged = M.merge_sources(national, local)
    assert merged.columns == ["point_id", "code_insee_commune", "consolidated_commune", "power"]
    rows = sorted(tuple(r) for r in merged.collect())
    assert rows == [
        ("b", None, "Paris", 2.0), ("c", 75056, "X", 22.9), ("d", None, "Ajaccio", None),
        ("e", 1053, "Y", 3.0), ("f", 75056, "Paris", 7.0), ("f", 75101, "Paris", 4.0),
        ("g", 75101, "Paris", None),
    ]


def test_merge_without_shared_columns_fails(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,)], "X int")
    with pytest.raises(ValueError):
        M.project_common_columns(a, b)
    with pytest.raises(ValueError):
        M.merge_sources(a.withColumn("code_insee_commune", F.lit("1")), b, label_column="y")


def test_merge_filters_on_unshared_code_column(spark):
    national = spark.createDataFrame([("a", "75056"), ("b", "1")], "point_id string, code_insee_commune string")
    local = spark.createDataFrame([("c",)], "point_id string")
    merged = M.merge_sources(national, local, label_column="consolidated_commune")
    assert sorted(r["point_id"] for r in merged.collect()) == ["b", "c"]
    assert merged.columns == ["point_id"]


def test_stamp_constant_replaces_in_place(spark):
    df = spark.createDataFrame([("x", "Lyon", 1)], "a string, consolidated_commune string, b int")
    out = M.stamp_constant(df, "consolidated_commune", "Paris")
    assert out.columns == df.columns and out.first()["consolidated_commune"] == "Paris"
    added = M.stamp_constant(df.drop("consolidated_commune"), "consolidated_commune", "Paris")
    assert added.columns[-1] == "consolidated_commune"


def test_typed_feed(spark, ansi):
    from borneflow.schemas import NATIONAL_COLUMNS

    values = {c: None for c in NATIONAL_COLUMNS}
    values.update({
        "prise_type_2": " True ", "gratuit": "0", "paiement_cb": "yes", "nbre_pdc": " 12 ",
        "puissance_nominale": "7,4", "consolidated_longitude": " 2.5 ", "date_mise_en_service": " 2021-03-05 ",
        "date_maj": "0001-01-01", "last_modified": "2024-06-18T05:40:36.117303+00:00", "nom_station": " A ",
        "num_pdl": "",
    })
    df = spark.createDataFrame([tuple(values[c] for c in NATIONAL_COLUMNS)], ", ".join(f"`{c}` string" for c in NATIONAL_COLUMNS))
    row = C.typed_national_feed(df).first()
    assert row["prise_type_2"] is True and row["gratuit"] is False and row["paiement_cb"] is None
    assert row["nbre_pdc"] == 12 and row["puissance_nominale"] == 7.4 and row["consolidated_longitude"] == 2.5
    assert row["date_mise_en_service"] == dt.date(2021, 3, 5) and row["date_maj"] is None
    assert row["last_modified"] == dt.datetime(2024, 6, 18, 5, 40, 36, 117303)
    assert row["nom_station"] == " A " and row["num_pdl"] == ""
