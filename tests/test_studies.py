"""Statistical studies against known values and plain Python over the newest versions."""

from __future__ import annotations

from collections import Counter
from math import prod

import numpy as np
import pytest
from compare import data_dir, duckdb_rows
from pyspark.sql import functions as F

from reportlens.operators.statistics import chi_square_tail
from reportlens.plans import studies
from reportlens.plans.reference_sql import reference_sql
from reportlens.sources.csv_reports import read_source_export
from reportlens.sources.tables import read_reports

NEWEST = reference_sql("upsert_clean_reports").replace("AND (_year_r IS NULL OR _year_r < 2020)", "")


def test_chi_square_tail_at_known_quantiles(spark):
    at_5_percent = [(1, 3.841459), (2, 5.991465), (3, 7.814728), (4, 9.487729), (5, 11.070498), (6, 12.591587)]
    rows = spark.createDataFrame([*at_5_percent, (1, 0.0), (3, 0.0), (3, 1e6)], "dof long, x double")
    found = [r[0] for r in rows.select(chi_square_tail(F.col("x"), F.col("dof"))).collect()]
    assert found == pytest.approx([0.05] * 6 + [1, 1, 0], abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_year_completeness_by_hand(spark, folder):
    base = f"{data_dir()}/{folder}"
    columns, rows = duckdb_rows(base, NEWEST)
    year, at = columns.index("year"), columns.index("submitted_ts")
    pairs = Counter((r[year], r[at].year) for r in rows if r[year] and r[at] and 1995 <= r[year] <= r[at].year <= 2025)
    last = max(s for _, s in pairs)
    upto = lambda y, d: sum(n for (of, s), n in pairs.items() if of == y and s <= y + d)

    def factor(d):
        years = range(1995, last - d)
        before = sum(upto(y, d) for y in years)
        return sum(upto(y, d + 1) for y in years) / before if before else 1

    expected = {
        y: upto(y, last - y) * prod(factor(d) for d in range(last - y, last - 1995)) for y in {y for y, _ in pairs}
    }
    found = {r["year"]: r for r in studies.year_completeness(spark, base).collect()}
    assert {y: r["expected_total"] for y, r in found.items()} == pytest.approx(expected)
    assert all(r["pct_complete"] == pytest.approx(100 * r["n_reported"] / expected[y]) for y, r in found.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hypothesis_tests_by_hand(spark, folder):
    base = f"{data_dir()}/{folder}"
    columns, rows = duckdb_rows(base, reference_sql("upsert_clean_reports"))
    reports = [dict(zip(columns, r)) for r in rows]
    cohorts = set(duckdb_rows(base, "SELECT cohort, state FROM state_cohorts")[1])
    years = [r["year"] for r in reports if r["year"]]
    early, late = sum(1950 <= y < 1995 for y in years), sum(1995 <= y < 2020 for y in years)
    seasons = [sum(r["season"] == s for r in reports) for s in studies.SEASONS]
    classes = [
        [sum((c, r["state"]) in cohorts and r["report_class"] == k for r in reports) for k in ("Class A", "Class B")]
        for c in {c for c, _ in cohorts}
    ]
    whole = sum(map(sum, classes))
    cells = {
        "internet_era": [(early, (early + late) * 45 / 70), (late, (early + late) * 25 / 70)],
        "seasons": [(n, sum(seasons) / 4) for n in seasons],
        "bear_cohorts": [(n, sum(row) * sum(c[k] for c in classes) / whole) for row in classes for k, n in enumerate(row)],
    }
    found = {r["hypothesis"]: r for r in studies.hypothesis_tests(spark, base).collect()}
    assert found.keys() == cells.keys()
    for name, row in found.items():
        statistic = sum((o - e) ** 2 / e for o, e in cells[name])
        assert row["n"] == sum(o for o, _ in cells[name]) and row["statistic"] == pytest.approx(statistic)
        assert row["effect"] == pytest.approx((statistic / row["n"]) ** 0.5) and 0 <= row["p_value"] <= 1


def test_missing_columns_are_named(spark, sf_tiny, scratch):
    reports = read_reports(spark, f"{sf_tiny}/sighting_reports.parquet").limit(3)
    reports.withColumnRenamed("state", "province").write.parquet(f"{scratch}/renamed")
    with pytest.raises(Exception, match="state"):
        read_reports(spark, f"{scratch}/renamed")
    reports.drop("observed").write.csv(f"{scratch}/export", header=True)
    with pytest.raises(ValueError, match="Nearest Town"):
        read_source_export(spark, f"{scratch}/export")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_class_a_odds_maximise_the_penalised_likelihood(spark, folder):
    base = f"{data_dir()}/{folder}"
    columns, rows = duckdb_rows(base, reference_sql("upsert_clean_reports"))
    reports = [dict(zip(columns, r)) for r in rows]
    used = [
        r
        for r in reports
        if r["report_class"] in ("Class A", "Class B") and None not in (r["state"], r["season"], r["year"])
    ]
    found = {(r["term"], r["level"]): r for r in studies.class_a_odds(spark, base).collect()}
    terms = sorted(found)
    assert set(terms) == {("intercept", ""), ("year", "")} | {(t, r[t]) for r in used for t in ("state", "season")}
    x = np.zeros((len(used), len(terms)))
    for row, r in zip(x, used):
        for term in (("intercept", ""), ("state", r["state"]), ("season", r["season"])):
            row[terms.index(term)] = 1
    assert [found[t]["n_reports"] for t in terms] == [len(used) if t[1] == "" else x[:, i].sum() for i, t in enumerate(terms)]
    x[:, terms.index(("year", ""))] = [(r["year"] - 2000) / 10 for r in used]
    weights = np.log([found[t]["odds_ratio"] for t in terms])
    share = 1 / (1 + np.exp(-x @ weights))
    gradient = x.T @ ([r["report_class"] == "Class A" for r in used] - share) - weights
    assert np.abs(gradient).max() < 1e-6
    errors = np.sqrt(np.diag(np.linalg.inv((x.T * (share * (1 - share))) @ x + np.eye(len(terms)))))
    assert [found[t]["std_error"] for t in terms] == pytest.approx(errors)
