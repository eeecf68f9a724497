"""Every table job with reference SQL returns exactly the rows DuckDB
computes from the same tables, on the smallest tables and on the copy full
of NULLs, repeated rows and repeated keys."""

from __future__ import annotations

from pathlib import Path

import pytest

from borneflow.plans import tables
from tests.conftest import assert_same_rows, data_root, duck_over

SQL_DIR = Path(tables.__file__).resolve().parent / "sql"
# Jobs that run the whole layered chain. The two end-to-end ones are checked
# on the odd tables; the single layers are covered by test_layers.py.
LAYERED = {"run_all_layers", "rerun_after_stop"}
SINGLE_LAYERS = {"build_silver", "write_catalog_table", "build_gold_detail", "build_gold_ranking",
                 "build_bronze_national"}
JOB_NAMES = {"scan_parquet": "scan_parquet_job", "write_partitioned_parquet": "write_partitioned_parquet_job"}


def _cases():
    folders = ["sf0.001", "odd"]
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem in SINGLE_LAYERS:
            continue
        for folder in folders:
            if path.stem in LAYERED and folder != "odd":
                continue
            yield pytest.param(path.stem, folder, id=f"{path.stem}-{folder}")


@pytest.mark.parametrize("name,folder", list(_cases()))
def test_job_matches_reference_sql(spark, name, folder):
    where = data_root() / folder
    if not where.exists():
        pytest.skip(f"{where} is absent")
    job = getattr(tables, JOB_NAMES.get(name, name))
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert_same_rows(job(spark, str(where)), duck_over(str(where)), sql)
