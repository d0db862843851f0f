"""Quantiles, fences, box statistics and histograms against brute-force Python over the same values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reportlens.operators import distributions as ds


def quantile(values, p):
    """Linear interpolation between order statistics at position (n - 1) p."""
    xs = sorted(values)
    h = (len(xs) - 1) * p
    j = math.floor(h)
    return xs[j] + (h - j) * (xs[min(j + 1, len(xs) - 1)] - xs[j])


def brute_box(values, k=1.5):
    q1, med, q3 = (quantile(values, p) for p in (0.25, 0.5, 0.75))
    lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    inside_low = [v for v in values if v >= lo]
    inside_high = [v for v in values if v <= hi]
    return {
        "q1": q1,
        "median": med,
        "q3": q3,
        "whisker_low": min(q1, min(inside_low)),
        "whisker_high": max(q3, max(inside_high)),
        "n_outliers": sum(1 for v in values if v < lo or v > hi),
    }


def brute_histogram(values, bins):
    lo, hi = float(min(values)), float(max(values))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    out = []
    for b in range(1, bins + 1):
        low = lo + (b - 1) * (hi - lo) / bins
        high = lo + b * (hi - lo) / bins
        n = sum(1 for v in values if low <= v < high or (b == bins and v == hi))
        out.append((b, low, high, n))
    return out


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v long")


def test_fixture_box_stats(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    row = ds.box_stats(df, "v").first()
    assert (row.q1, row.median, row.q3) == (1.75, 2.5, 4.75)
    assert (row.whisker_low, row.whisker_high, row.n_outliers) == (1.0, 4.75, 1)
    fences = ds.iqr_fences(df, "v").first()
    assert (fences.lower_fence, fences.upper_fence) == (-2.75, 9.25)


def test_fixture_histograms(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (4.0,), (10.0,)], "v double")
    rows = ds.histogram(df, "v", bins=5).orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 1, 1, 0, 1]
    const = spark.createDataFrame([(3.0,), (3.0,), (3.0,)], "v double")
    rows = ds.histogram(const, "v", bins=5).orderBy("bin").collect()
    assert (rows[0].bin_low, rows[-1].bin_high) == (2.5, 3.5)
    assert [r.n for r in rows] == [0, 0, 3, 0, 0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(1850, 2030), min_size=1, max_size=60))
def test_box_stats_match_brute_force(spark, values):
    row = ds.box_stats(frame(spark, values), "v").first().asDict()
    expected = brute_box(values)
    for key, value in expected.items():
        assert row[key] == pytest.approx(value), key


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(1850, 2030), min_size=1, max_size=60), st.integers(1, 12))
def test_histogram_matches_brute_force(spark, values, bins):
    rows = ds.histogram(frame(spark, values), "v", bins=bins).orderBy("bin").collect()
    got = [(r.bin, r.bin_low, r.bin_high, r.n) for r in rows]
    assert got == brute_histogram(values, bins)
    assert sum(r.n for r in rows) == len(values)


def test_empty_inputs_give_nulls_not_errors(spark):
    empty = spark.createDataFrame([], "v long")
    fences = ds.iqr_fences(empty, "v").first()
    assert fences.n == 0 and fences.q1 is None and fences.lower_fence is None
    assert ds.histogram(empty, "v").count() == 0
    summary = ds.outlier_summary(empty, "v").first()
    assert summary.n_outliers == 0 and summary.pct_outliers is None


def test_grouped_box_stats_per_group(spark):
    data = [("a", v) for v in (1, 2, 3, 10)] + [("b", v) for v in (5, 5, 6)]
    df = spark.createDataFrame(data, "g string, v long")
    rows = {r.g: r for r in ds.box_stats(df, "v", ("g",)).collect()}
    assert rows["a"].n_outliers == 1 and rows["a"].q3 == 4.75
    assert rows["b"].median == 5.0 and rows["b"].n_values == 3


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(1850, 2030), min_size=1, max_size=300))
def test_approx_quantiles_rank_condition(spark, values):
    row = ds.approx_quantiles(frame(spark, values), "v", accuracy=1000).first()
    n = len(values)
    xs = np.array(values)
    for p, v in zip((0.25, 0.5, 0.75), row["_q"]):
        assert v in values
        assert (xs < v).sum() <= (p + 0.01) * n
        assert (xs <= v).sum() >= (p - 0.01) * n


def test_exact_moments(spark):
    values = [1990, 1995, 2000, 2000, 2011]
    freq = ds.value_frequencies(frame(spark, values), "v")
    n, mean, std = ds.exact_moments(freq)
    row = freq.agg(n, mean, std).first()
    assert row.n == 5 and row.mean == pytest.approx(np.mean(values))
    assert row.std == pytest.approx(np.std(values, ddof=1))


def test_epoch_seconds_is_zone_free(spark):
    df = spark.createDataFrame([("2005-02-28 00:00:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    assert df.select(ds.epoch_seconds(F.col("t"))).first()[0] == 1109548800
