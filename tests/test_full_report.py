"""Each section of the full report against the reference SQL of the job it repeats."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from compare import data_dir, duckdb_rows

from reportlens.plans.reference_sql import reference_sql
from reportlens.plans.report import full_report

# Section: the columns that make its key. A section has the name of its job but for two.
SECTIONS = {
    "audit": ["metric"],
    "null_profile": ["column_name"],
    "category_counts": ["stage", "column_name", "value"],
    "year_iqr_fences": [],
    "year_outliers": [],
    "year_box_stats": [],
    "year_histogram": ["bin"],
    "describe_clean": ["column_name"],
    "top_states": ["state"],
    "decade_counts": ["decade"],
    "top_state_class_share": ["state"],
    "season_class_crosstab": ["season", "report_class"],
    "top_state_season_crosstab": ["state", "season"],
    "top_state_class_percent": ["state"],
    "class_share": ["report_class"],
    "season_counts": ["season"],
    "month_counts": ["month"],
    "yearly_count_stats": [],
    "yearly_timeline": ["year"],
    "monthly_box_stats": ["month"],
    "peak_trough_years": [],
    "hypotheses": ["metric"],
}
OTHER_NAMES = {"audit": "audit_report", "hypotheses": "hypothesis_report"}


def _as_number(value):
    if isinstance(value, dt.datetime):
        return (value - dt.datetime(1970, 1, 1)).total_seconds() // 1
    return value if value is None else round(float(value), 6)


def _cells(base, section):
    """The (key, metric, value) rows of a result; empty cells are counted without their metric."""
    columns, rows = duckdb_rows(base, reference_sql(OTHER_NAMES.get(section, section)))
    keys = SECTIONS[section]
    for row in rows:
        cells = dict(zip(columns, row))
        key = "|".join("null" if cells[k] is None else str(cells[k]) for k in keys) if keys else None
        for metric, value in cells.items():
            if metric not in keys and isinstance(value, int | float | Decimal | dt.datetime):
                yield key, metric, _as_number(value)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_section_equals_its_job(spark, folder):
    base = f"{data_dir()}/{folder}"
    found = {}
    for r in full_report(spark, base).where("value is not null").collect():
        found.setdefault(r["section"], Counter())[r["key"], r["metric"], _as_number(r["value"])] += 1
    assert found == {section: Counter(_cells(base, section)) for section in SECTIONS}
