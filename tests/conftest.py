"""Shared fixtures: a local Spark session, the table folders and a DuckDB
connection over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("irve_points", "paris_points", "irve_updates", "communes")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="borneflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("borneflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(data_root() / "sf0.01")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def sql_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert sorted(names) == sorted(columns), (names, columns)
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same_rows(df, con, sql):
    got = rows_of(df)
    expected = sql_rows(con, sql, df.columns)
    assert len(got) == len(expected)
    assert got == expected
