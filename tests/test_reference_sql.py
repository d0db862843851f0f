"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from compare import data_dir, diff, duckdb_rows

from reportlens.plans.catalog import JOBS
from reportlens.plans.reference_sql import available, reference_sql

# Jobs whose end state equals another job's reference result.
SAME_AS = {
    "compact_clean_reports": "upsert_clean_reports",
    "stream_clean_reports": "clean_reports",
    "stream_current_reports": "current_reports",
}


def _cases():
    names = available() + sorted(SAME_AS)
    return [(name, folder) for folder in ("sf0.01", "odd") for name in names]


@pytest.mark.parametrize("name,folder", _cases())
def test_job_matches_reference_sql(spark, name, folder):
    base = f"{data_dir()}/{folder}"
    if not os.path.exists(f"{base}/sighting_reports.parquet"):
        pytest.skip(f"no tables in {base}")
    df = JOBS[name](spark, base)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(base, reference_sql(SAME_AS.get(name, name)))
    assert df.columns == cols
    problem = diff(rows, expected)
    assert not problem, problem


def test_every_job_is_registered():
    assert set(available()) <= set(JOBS)
