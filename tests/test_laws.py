"""Invariants of the operators on the real tables, and a property test of the
tolerant date rule against a plain Python statement of it."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from borneflow.operators import cleaning as C
from borneflow.operators import merging as M
from borneflow.operators import quality as Q
from borneflow.operators import reports as R
from borneflow.operators import versions as V
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def feeds(spark, request):
    where = data_root() / request.param
    if not where.exists():
        pytest.skip(f"{where} is absent")
    read = lambda t: spark.read.parquet(f"{where}/{t}.parquet")
    return read("irve_points"), read("paris_points"), read("irve_updates")


def test_merge_row_law(feeds):
    national, paris, _ = feeds
    excluded = national.where(F.col("code_insee_commune") == "75056").count()
    merged = M.merge_sources(C.null_sentinel_dates(national), paris)
    assert merged.count() == national.count() - excluded + paris.count()
    kept = M.exclude_key_keep_nulls(national, "code_insee_commune", "75056")
    assert kept.count() + excluded == national.count()


def test_cleaning_is_idempotent_and_audit_goes_to_zero(feeds):
    national, _, _ = feeds
    once = C.null_sentinel_dates(national)
    assert once.exceptAll(C.null_sentinel_dates(once)).isEmpty()
    assert once.count() == national.count()
    assert all(r["bad_count"] == 0 for r in R.audit_date_columns(once).collect())


def test_counts_sum_to_rows(feeds):
    national, paris, changes = feeds
    n = national.count()
    assert R.count_by_city(national).agg(F.sum("count")).first()[0] == n
    assert Q.dedupe_exact_rows(national).agg(F.sum("n_copies")).first()[0] == n
    assert M.union_all(national.select("id_pdc_itinerance"), changes.select("id_pdc_itinerance")).count() == n + changes.count()
    valid, quarantined = Q.quarantine_invalid_points(national)
    assert valid.count() + quarantined.count() == n
    latest = V.latest_record_per_point(national)
    assert latest.agg(F.sum("n_versions")).first()[0] == national.where(
        F.col("id_pdc_itinerance").isNotNull() & (F.lower("id_pdc_itinerance") != "non concerné")
    ).count()


def _python_leading_date(text):
    m = re.match(r"^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})", text, flags=re.ASCII)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


DATE_TEXT = st.one_of(
    st.from_regex(r"\A\s{0,2}\d{1,4}-\d{1,2}-\d{1,2}(\s\d\d:\d\d)?\Z", fullmatch=True),
    st.builds(lambda d: d.isoformat(), st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31))),
    st.text(alphabet="0123456789-/ :aT", max_size=14),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATE_TEXT, min_size=50, max_size=80))
def test_leading_date_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, date_mise_en_service string")
    got = {r["i"]: r["partition_date"] for r in C.derive_partition_date(df, "2025-06-18").collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_leading_date(t), t


def test_quarantine_outputs_and_rule_counts(spark, feeds, tmp_path):
    national, _, _ = feeds
    checked = Q.check_and_split(national, str(tmp_path / "checked"), "2025-06-18")
    valid, quarantined = checked["valid"], checked["quarantined"]
    assert valid.count() + quarantined.count() == national.count()
    assert valid.columns == national.columns
    counts = {r["rule"]: r["n_rows"] for r in checked["rule_counts"].collect()}
    exploded = quarantined.select(F.explode("reasons").alias("r")).groupBy("r").count().collect()
    assert {r["r"]: r["count"] for r in exploded} == {k: v for k, v in counts.items() if v}


def test_checked_rows_are_written_without_sorting_by_status(spark, feeds, tmp_path, monkeypatch):
    def split(*keys):
        raise AssertionError(f"a task's rows are sorted by {keys}")

    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.partitionBy", split)
    # An empty feed has both folders too.
    checked = Q.check_and_split(feeds[0].limit(0), str(tmp_path / "checked"), "2025-06-18")
    assert checked["valid"].columns == feeds[0].columns
    assert checked["quarantined"].columns == [*feeds[0].columns, "reasons"]
    assert checked["valid"].count() == checked["quarantined"].count() == 0
