"""The layered run end to end on small made-up feeds written as CSV."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from borneflow.plans import layers, tables
from borneflow.schemas import NATIONAL_COLUMNS
from borneflow.session import is_local

RUN = dt.date(2025, 6, 18)


def _national_csv(path):
    # Made-up national rows: a Paris row coded 75056 (dropped by the merge),
    # a placeholder date, a repeated row and a line break inside a field.
    rows = [
        {"id_pdc_itinerance": "P1", "code_insee_commune": "75056", "consolidated_commune": "Paris",
         "coordonneesXY": "[2.35, 48.85]", "date_mise_en_service": "2021-03-05", "puissance_nominale": "22"},
        {"id_pdc_itinerance": "P2", "code_insee_commune": "69123", "consolidated_commune": "Lyon",
         "coordonneesXY": "[4.83,45.76]", "date_mise_en_service": "0001-01-01", "puissance_nominale": "7,4",
         "adresse_station": "1 rue\nde la Gare"},
        {"id_pdc_itinerance": "P2", "code_insee_commune": "69123", "consolidated_commune": "Lyon",
         "coordonneesXY": "[4.83,45.76]", "date_mise_en_service": "0001-01-01", "puissance_nominale": "7,4",
         "adresse_station": "1 rue\nde la Gare"},
        {"id_pdc_itinerance": "P3", "code_insee_commune": None, "consolidated_commune": "Lyon",
         "coordonneesXY": "[a, b]", "date_mise_en_service": "2021-02-30", "puissance_nominale": "n/a"},
    ]
    lines = [",".join(NATIONAL_COLUMNS)]
    for r in rows:
        vals = []
        for c in NATIONAL_COLUMNS:
            v = r.get(c)
            vals.append("" if v is None else '"' + v.replace('"', '""') + '"')
        lines.append(",".join(vals))
    path.write_text("\n".join(lines) + "\n")


def _paris_csv(path):
    # Made-up Paris-feed rows, including one coded 75056 that must stay.
    path.write_text(
        "id_pdc_itinerance;id_station_itinerance;nom_station;adresse_station;code_insee_commune;arrondissement;"
        "coordonneesXY;nbre_pdc;puissance_nominale;prise_type_2;prise_type_combo_ccs;gratuit;horaires;"
        "accessibilite_pmr;nom_operateur;date_mise_en_service;date_maj;statut_pdc\n"
        "C1;S1;N1;A1;75101;1;2.34,48.86;2;22.0;true;false;false;24/7;x;Op;2022-01-02;2022-01-03;en service \n"
        "C2;S2;N2;A2;75056;;2.30,48.80;1;7.0;;;;;;Op;;;\n"
    )


@pytest.fixture()
def cfg(tmp_path):
    _national_csv(tmp_path / "national.csv")
    _paris_csv(tmp_path / "paris.csv")
    return layers.RunConfig(
        national_path=str(tmp_path / "national.csv"),
        paris_path=str(tmp_path / "paris.csv"),
        root=str(tmp_path / "lake"),
        run_date=RUN,
        jdbc_url=f"jdbc:derby:{tmp_path}/serving;create=true",
        jdbc_properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"},
    )


def test_full_run(spark, cfg):
    out = layers.run_pipeline(spark, cfg)
    staged = out["staging.staged"]
    assert staged.count() == 4
    assert staged.where(F.col("date_mise_en_service").isNull()).count() == 2
    audit = {r["column_name"]: r["bad_count"] for r in out["staging.audit"].collect()}
    assert audit["date_mise_en_service"] == 2
    silver = layers.read_silver(spark, cfg)
    assert silver.count() == 3 + 2
    rows = {r["id_pdc_itinerance"]: r for r in silver.collect()}
    assert rows["P2"]["partition_date"] == RUN and rows["P2"]["puissance_nominale"] is None
    assert rows["P3"]["partition_date"] is None and rows["P3"]["lon"] is None
    assert rows["C1"]["consolidated_commune"] == "Paris" and rows["C1"]["lat"] == 48.86
    ranking = [tuple(r) for r in layers.published_ranking(spark, cfg).collect()]
    assert ranking == [("Lyon", 3), ("Paris", 2)]
    assert sum(c for _, c in ranking) == silver.count()
    detail = layers._read_published(spark, cfg, cfg.detail_table)
    assert detail.count() == silver.count()


def test_rerun_after_partial_run_matches_clean_run(spark, cfg, tmp_path):
    earlier = replace(cfg, run_date=RUN - dt.timedelta(days=40))
    layers.run_pipeline(spark, earlier)
    layers.run_pipeline(spark, cfg, ("staging", "bronze_national"))
    with pytest.raises(layers.IncompleteOutputError):
        layers.read_committed(spark, str(tmp_path / "lake" / "never-written"))
    layers.run_pipeline(spark, cfg)
    after = sorted(tuple(r) for r in layers.read_silver(spark, cfg).select("id_pdc_itinerance", "partition_date").collect())
    clean = replace(cfg, root=str(tmp_path / "clean"), jdbc_url=None)
    layers.run_pipeline(spark, clean)
    expected = sorted(tuple(r) for r in layers.read_silver(spark, clean).select("id_pdc_itinerance", "partition_date").collect())
    assert after == expected


def test_missing_input_stops_the_run(spark, cfg, tmp_path):
    broken = replace(cfg, paris_path=str(tmp_path / "missing.csv"))
    with pytest.raises(Exception):
        layers.run_pipeline(spark, broken)


def test_interrupted_write_is_refused_then_replaced(spark, cfg, tmp_path):
    import os

    layers.run_pipeline(spark, cfg, ("staging", "bronze_national", "bronze_paris", "silver"))
    silver = str(tmp_path / "lake" / "silver" / cfg.silver_table)
    # Leave the silver folder as a stopped write would: no commit marker and
    # a partition folder holding a stray file.
    os.remove(os.path.join(silver, "_SUCCESS"))
    stray = os.path.join(silver, "year=1999", "month=1", "day=1")
    os.makedirs(stray)
    with open(os.path.join(stray, "part-00000-stray.snappy.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    with pytest.raises(layers.IncompleteOutputError):
        layers.run_pipeline(spark, cfg, ("gold_detail",))
    layers.run_pipeline(spark, cfg)
    assert not os.path.exists(os.path.join(silver, "year=1999"))
    assert layers.read_silver(spark, cfg).count() == 5


def test_layer_groups_run_in_order(spark, cfg):
    cfg = cfg.resolved()
    layers.stage_feed(spark, cfg)
    bronze = layers.build_bronze(spark, cfg)
    assert bronze["national.row_count"].first()["n_rows"] == 4
    assert bronze["paris.row_count"].first()["n_rows"] == 2
    layers.build_silver(spark, cfg)
    gold = layers.build_gold(spark, cfg)
    assert [tuple(r) for r in gold["ranking"].collect()] == [("Lyon", 3), ("Paris", 2)]
    assert gold["row_count"].first()["n_rows"] == 5


@pytest.mark.parametrize("master, alone", [("local[4]", True), ("local-cluster[2,1,1024]", False), ("yarn", False)])
def test_only_one_process_is_local(master, alone):
    assert is_local(SimpleNamespace(sparkContext=SimpleNamespace(master=master))) is alone


def test_clusters_without_a_database_stage_to_files(spark, small_dir, monkeypatch):
    monkeypatch.setattr(tables, "is_local", lambda spark: False)
    assert tables.build_bronze_national(spark, small_dir).count() == tables.national(spark, small_dir).count()
    with pytest.raises(RuntimeError, match="serving database"):
        tables.build_gold_ranking(spark, small_dir)


@pytest.mark.parametrize("job", [tables.build_silver, tables.write_catalog_table])
def test_silver_needs_no_database(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(tables, "serving_database", lambda spark: pytest.fail("no database is needed"))
    monkeypatch.setattr(tables, "is_local", lambda spark: False)
    assert job(spark, small_dir).count() > tables.paris(spark, small_dir).count()
