"""Yearly statistics, peaks, eras, cohort rates and label shares on hand-made rows with ties and empty groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reportlens.operators import comparisons as cp


def test_peak_and_trough_take_the_earliest_year_on_ties(spark):
    counts = spark.createDataFrame([(1998, 1), (1999, 1), (2000, 5), (2001, 5)], "year long, n long")
    peak_year, peak_n = cp.peak()
    low_year, low_n = cp.trough()
    late_year, late_n = cp.peak(where=F.col("year") >= F.lit(2001))
    row = counts.agg(peak_year.alias("p"), peak_n.alias("pn"), low_year.alias("t"), low_n.alias("tn"), late_year, late_n).first()
    assert tuple(row) == (2000, 5, 1998, 1, 2001, 5)


def test_count_stats_of_no_years(spark):
    empty = spark.createDataFrame([], "year long, n long")
    assert tuple(cp.count_stats(empty).first()) == (0, None, None, None, None)


def test_eras_are_half_open_and_cover_every_year(spark):
    years = [1949, 1994, 1995, 2009, 2010, 2024, None]
    df = spark.createDataFrame([(y,) for y in years], "year long")
    row = df.agg(*cp.era_counts(df, [1995, 2010])).first()
    assert tuple(row) == (2, 2, 2)


def test_cohort_rate_is_pooled_and_keeps_empty_cohorts(spark):
    rows = [("Ohio", "Class A")] * 9 + [("Ohio", "Class B")] + [("Utah", "Class B")] * 9 + [("Utah", "Class A")]
    rows += [("Utah", "Class C"), ("Utah", None), (None, "Class A")]
    clean = spark.createDataFrame(rows, "state string, report_class string")
    cohorts = spark.createDataFrame(
        [("pair", "Ohio"), ("pair", "Utah"), ("pair", "Utah"), ("none", "Iowa")], "cohort string, state string"
    )
    got = {r.cohort: tuple(r)[1:] for r in cp.cohort_class_rate(clean, cohorts).collect()}
    # Pooled: 10 of 20 A-or-B rows are class A, whatever each state's own rate.
    assert got == {"pair": (20, 10, 50.0), "none": (0, 0, None)}


def test_label_set_share_matches_brute_force(spark):
    rng = random.Random(7)
    labels = ["Spring", "Summer", "Fall", "Winter", "Unknown", None]
    values = [rng.choice(labels) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "season string")
    row = cp.label_set_share(df, "season", ["Summer", "Fall"]).first()
    known = [v for v in values if v is not None]
    n_in = sum(v in ("Summer", "Fall") for v in known)
    assert (row.n_in, row.n_other, row.n_total) == (n_in, len(known) - n_in, len(known))
    assert row.pct_in == pytest.approx(100.0 * n_in / len(known))
    assert row.pct_in + row.pct_other == pytest.approx(100.0)
