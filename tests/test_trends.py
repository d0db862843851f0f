"""Waves, era breaks, place counts and follow-up answers against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from compare import data_dir, duckdb_rows

from reportlens.operators import spread
from reportlens.operators.versions import versions_as_of
from reportlens.plans import cleaning, trends
from reportlens.plans.reference_sql import reference_sql

FOLDERS = ["sf0.01", "odd"]


def _rows(base, query):
    columns, rows = duckdb_rows(base, reference_sql(query))
    return [dict(zip(columns, r)) for r in rows]


def _month(number):
    return dt.date(number // 12, number % 12 + 1, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_strongest_waves(spark, folder):
    base = f"{data_dir()}/{folder}"
    counts = defaultdict(lambda: defaultdict(int))
    for r in _rows(base, "upsert_clean_reports"):
        if r["state"] is not None and r["submitted_ts"]:
            counts[r["state"]][r["submitted_ts"].year * 12 + r["submitted_ts"].month - 1] += 1
    months = range(min(map(min, counts.values())), max(map(max, counts.values())) + 1)
    expected = {}
    for state, n in counts.items():
        usual, best = Fraction(sum(n.values()), len(months)), None
        for first in months:
            total = reports = 0
            for last in range(first, months.stop):
                reports += n.get(last, 0)
                total += n.get(last, 0) - 2 * usual
                if best is None or total > best[0]:
                    best = (total, first, last, reports)
        expected[state] = (_month(best[1]), _month(best[2]), best[3], pytest.approx(float(best[0])))
    found = {r["state"]: tuple(r)[1:] for r in trends.report_waves(spark, base).collect()}
    assert found == expected


def test_best_eras_of_all():
    draw = random.Random(3)
    for _ in range(60):
        counts = [draw.randrange(4) for _ in range(draw.randint(3, 12))]
        error = lambda cuts: sum(trends.squared_error(counts[a:b]) for a, b in zip((0, *cuts), (*cuts, len(counts))))
        best = min(combinations(range(1, len(counts)), 2), key=lambda cuts: (error(cuts), cuts))
        assert trends.best_starts(counts, 3) == (0, *best)


@pytest.mark.parametrize("folder", FOLDERS)
def test_era_breaks(spark, folder):
    base = f"{data_dir()}/{folder}"
    years = [r["year"] for r in _rows(base, "upsert_clean_reports") if r["year"] and 1950 <= r["year"] <= 2019]
    found = defaultdict(list)
    for r in trends.era_breaks(spark, base).orderBy("era").collect():
        found[r["partition"]].append(r)
    assert [(r["first_year"], r["last_year"]) for r in found["project"]] == [(1950, 1994), (1995, 2009), (2010, 2019)]
    for rows in found.values():
        error = 0
        for r in rows:
            counts = [years.count(y) for y in range(r["first_year"], r["last_year"] + 1)]
            mean = sum(counts) / len(counts)
            error += sum((n - mean) ** 2 for n in counts)
            assert (r["n_reports"], r["mean_per_year"]) == (sum(counts), pytest.approx(mean))
        assert [r["squared_error"] for r in rows] == [pytest.approx(error)] * 3
    assert found["best"][0]["squared_error"] <= found["project"][0]["squared_error"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_place_spread_is_close_to_exact_counts(spark, folder):
    base = f"{data_dir()}/{folder}"
    rows = [r for r in _rows(base, "clean_reports") if r["submitted_ts"]]
    month = lambda r: r["submitted_ts"].year * 12 + r["submitted_ts"].month - 1
    months = range(min(map(month, rows)), max(map(month, rows)) + 1)
    found = {r["month"]: tuple(r)[1:] for r in trends.place_spread(spark, base).collect()}
    assert found.keys() == {_month(m) for m in months}
    for m in months:
        within = [r for r in rows if m - 12 < month(r) <= m]
        for n, columns in zip(found[_month(m)], trends.COUNTED.values()):
            values = {tuple(r[c] for c in columns) for r in within}
            exact = sum(None not in v for v in values)
            assert abs(n - exact) <= max(1, 0.05 * exact) and (exact or n == 0)


def test_stored_summaries_take_new_arrivals(spark):
    df = spark.range(4000).selectExpr("id % 1500 x", "date_add(date'2020-01-01', cast(id % 40 as int)) d", "id % 2 = 0 old")
    day = df["d"]
    stored = spread.daily_summaries(df.where("old"), day, {"n": ["x"]})
    both = spread.add_arrivals(spread.add_arrivals(stored, spread.daily_summaries(df.where("not old"), day, {"n": ["x"]})), stored)
    for first, last in (("2020-01-01", "2020-02-09"), ("2020-01-05", "2020-01-06"), ("2021-01-01", "2021-01-02")):
        exact = df.where(day.between(first, last)).select("x").distinct().count()
        assert spread.distinct_between(both, first, last).first()["n"] == pytest.approx(exact, rel=0.04)


@pytest.mark.parametrize("folder", FOLDERS)
def test_followup_answers_match_reference(spark, folder):
    """The reference picks the version for each form with an as-of join."""
    base = f"{data_dir()}/{folder}"
    expected = {(r["report_id"], r["received_at"]): r for r in _rows(base, "followup_answers")}
    found = [r.asDict() for r in cleaning.followup_answers(spark, base, partitions=5).collect()]
    assert {(r["report_id"], r["received_at"]): r for r in found} == expected and len(found) == len(expected)
    assert any(r["filled_fields"] for r in found)


@pytest.mark.parametrize("partitions", [1, 4, 30])
def test_versions_as_of_any_split(spark, scratch, partitions):
    draw = random.Random(partitions)
    versions = [(draw.choice([1, 1, 1, 2, 5]), draw.randrange(500), i) for i in range(300)]
    versions = list({v[:2]: v for v in versions}.values())
    moments = [(draw.choice([0, 1, 1, 2, 3, 5]), draw.randrange(-5, 520), i) for i in range(300)]
    found = versions_as_of(
        spark.createDataFrame(moments, "report_id long, asked long, number long"),
        spark.createDataFrame(versions, "report_id long, ingested_at long, value long"),
        "asked",
        partitions,
        scratch,
    ).collect()
    newest = lambda m: max((v for v in versions if v[0] == m[0] and v[1] <= m[1]), default=None)
    assert {tuple(r)[:3]: r["version"] and tuple(r["version"]) for r in found} == {m: newest(m) for m in moments}
