"""The approximate quartile jobs keep their rank within the sketch's error, on the right stage."""

from __future__ import annotations

from collections import defaultdict

from compare import duckdb_rows

from reportlens.plans import distributions
from reportlens.plans.reference_sql import reference_sql
from reportlens.schema import PRESET


def check_ranks(row, values: list) -> None:
    """Each quartile's rank among ``values`` is off by at most one row or the sketch's share of them."""
    assert row["n"] == len(values)
    slack = max(1, len(values) / PRESET.approx_accuracy)
    for share, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        if values:
            below, upto = sum(v < row[name] for v in values), sum(v <= row[name] for v in values)
            assert below - slack <= share * len(values) <= upto + slack, name
        else:
            assert row[name] is None


def test_year_quartiles_of_typed_reports(spark, sf_small):
    columns, rows = duckdb_rows(sf_small, reference_sql("typed_reports"))
    at = columns.index("year")
    check_ranks(distributions.approx_year_quartiles(spark, sf_small).first(), [r[at] for r in rows if r[at] is not None])


def test_submission_quartiles_of_clean_reports_by_state(spark, sf_small):
    columns, rows = duckdb_rows(sf_small, reference_sql("clean_reports"))
    state, submitted = columns.index("state"), columns.index("submitted_ts")
    by_state = defaultdict(list)
    for row in rows:
        if row[state] is not None:
            by_state[row[state]] += [row[submitted]] if row[submitted] else []
    found = {r["state"]: r for r in distributions.approx_submitted_quartiles(spark, sf_small).collect()}
    assert found.keys() >= {s for s, values in by_state.items() if values} and found.keys() <= by_state.keys()
    for name, row in found.items():
        check_ranks(row, by_state[name])
