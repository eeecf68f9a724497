"""Sources and sinks: CSV round trips, partitioned Parquet, catalog tables
and JDBC (on an embedded Derby database that lives inside the test's own
Spark process)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from borneflow.operators.cleaning import with_partition_columns
from borneflow.schemas import PARTITION_KEYS
from borneflow.sinks import replace_partitions, write_catalog_table, write_csv_folders, write_partitioned_parquet
from borneflow.sources import scan_csv, scan_csv_comma, scan_csv_semicolon, scan_delivery_folder, scan_parquet

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def test_csv_with_quotes_breaks_and_edge_spaces(spark, tmp_path):
    # Made-up rows with awkward text: quotes, separators, line breaks, spaces.
    rows = [("a", 'say "hi"', "x,y"), ("b", "two\nlines", " padded "), ("c", None, "")]
    df = spark.createDataFrame(rows, "k string, t string, u string")
    out = str(tmp_path / "csv")
    write_csv_folders(df.withColumn("part", F.lit("p1")), out, "part")
    back = scan_csv(spark, out, ",", "k string, t string, u string, part string")
    got = sorted((r["k"], r["t"], r["u"], r["part"]) for r in back.collect())
    assert got == [("a", 'say "hi"', "x,y", "p1"), ("b", "two\nlines", " padded ", "p1"), ("c", None, None, "p1")]


def test_csv_file_or_folder_and_inference(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    (folder / "one.csv").write_text('code;n\n"01053";"7"\n"2A004";"8"\n')
    (folder / "two.csv").write_text('code;n\n"75056";"9"\n')
    assert scan_csv_semicolon(spark, str(folder), schema="code string, n int").count() == 3
    assert scan_csv_semicolon(spark, str(folder / "one.csv"), schema="code string, n int").count() == 2
    inferred = scan_csv_semicolon(spark, str(folder), infer_types=True)
    assert dict(inferred.dtypes)["n"] == "int"
    comma = tmp_path / "c.csv"
    comma.write_text('a,b\n"x ""q""",1\n')
    assert scan_csv_comma(spark, str(comma), schema="a string, b int").first()["a"] == 'x "q"'


def _dated(spark, dates):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, date_mise_en_service string")
    return with_partition_columns(df, dt.date(2025, 6, 18))


def test_partitioned_write_replaces_all_partitions(spark, tmp_path):
    path = str(tmp_path / "bronze")
    first = _dated(spark, ["2021-03-05", "2022-01-02", "bad", None])
    write_partitioned_parquet(first, path)
    back = scan_parquet(spark, path)
    assert back.columns[-3:] == PARTITION_KEYS
    assert back.count() == 4
    assert back.where(F.col("year").isNull()).count() == 1
    assert any(n.startswith("year=__HIVE_DEFAULT_PARTITION__") for n in os.listdir(path))
    assert all(f.endswith(".snappy.parquet") for _, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))
    write_partitioned_parquet(_dated(spark, ["2023-07-07"]), path)
    again = scan_parquet(spark, path)
    assert [tuple(r) for r in again.select(*PARTITION_KEYS).collect()] == [(2023, 7, 7)]
    assert sorted(n for n in os.listdir(path) if n.startswith("year=")) == ["year=2023"]


def test_replace_partitions_keeps_other_partitions(spark, tmp_path):
    path = str(tmp_path / "bronze")
    write_partitioned_parquet(_dated(spark, ["2021-03-05", "2022-01-02", "bad"]), path)
    batch = _dated(spark, ["2021-03-05", "bad", "bad"]).withColumn("i", F.col("i") + 100)
    replace_partitions(batch, path)
    got = sorted((r["i"], r["year"]) for r in scan_parquet(spark, path).collect())
    assert got == [(1, 2022), (100, 2021), (101, None), (102, None)]


def test_missing_parquet_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        scan_parquet(spark, str(tmp_path / "nothing"))


def test_catalog_table_overwrite_at_path(spark, tmp_path):
    path = str(tmp_path / "silver")
    write_catalog_table(_dated(spark, ["2021-03-05", "2022-01-02"]), "silver_test_table", path)
    assert spark.table("silver_test_table").count() == 2
    write_catalog_table(_dated(spark, ["2020-02-02"]), "silver_test_table", path)
    table = spark.table("silver_test_table")
    assert [r["year"] for r in table.collect()] == [2020]
    assert sorted(n for n in os.listdir(path) if n.startswith("year=")) == ["year=2020"]


def test_delivery_folder_names_rows_by_file(spark, tmp_path):
    folder = tmp_path / "deliveries"
    folder.mkdir()
    header = "change_id,received_at,last_modified,action,id_pdc_itinerance,id_station_itinerance,nom_operateur,code_insee_commune,consolidated_commune,coordonneesXY,puissance_nominale,date_mise_en_service,date_maj\n"
    (folder / "d1.csv").write_text(header + "1,2025-06-18T01:00:00.000000+00:00,2025-06-17T23:00:00.5+00:00,upsert,P1,S1,Op,01001,Town,\"[1.0, 2.0]\",22,2021-01-01,2025-06-17\n")
    assert scan_delivery_folder(spark, str(folder)).count() == 1
    (folder / "d2.csv").write_text(header + "2,2025-06-19T01:00:00+00:00,2025-06-19T00:00:00+00:00,delete,P1,,,,,,,,2025-06-19\n")
    back = scan_delivery_folder(spark, str(folder)).orderBy("change_id").collect()
    assert [r["delivery_file"] for r in back] == ["d1.csv", "d2.csv"]
    assert back[0]["last_modified"] == dt.datetime(2025, 6, 17, 23, 0, 0, 500000)
    assert back[1]["nom_operateur"] is None


def test_hot_partition_is_split_over_files(spark, tmp_path):
    hot = ["2021-03-05"] * 100 + [None] * 70 + ["2022-01-02", "2023-04-05"]
    hot = hot * 20
    df = _dated(spark, hot).repartition(6)
    path = str(tmp_path / "rebalanced")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        write_partitioned_parquet(df, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    back = scan_parquet(spark, path)
    assert back.count() == len(hot)
    assert sorted(r["i"] for r in back.collect()) == list(range(len(hot)))

    def files(*parts):
        folder = os.path.join(path, *parts)
        return [f for f in os.listdir(folder) if f.endswith(".parquet")]

    assert 2 <= len(files("year=2021", "month=3", "day=5")) <= 6
    assert len(files("year=2022", "month=1", "day=2")) == 1
    assert 2 <= len(files("year=2025", "month=6", "day=18")) <= 6
