"""Year repair, date parsing, percents and decades on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reportlens.functions import candidate_year, decade, parse_submitted_date, percent_1dp, repair_year
from reportlens.operators.cleaning import clean_reports, type_reports
from reportlens.schema import RAW_SCHEMA

YEAR_CASES = [
    ("2005", 2005),
    ("1995.0", 1995),
    (" 1995 ", 1995),
    ("\t2001\n", 2001),
    ("Late 1970's", 1970),
    ("1978-1979", 1978),
    ("Summer of 1982", 1982),
    ("95", None),
    ("19950", None),
    ("ref 123456", None),
    ("unsure", None),
    ("N/A", None),
    ("1995.5", None),
    ("1799", None),
    ("1800", 1800),
    ("2019", 2019),
    ("2020", 2020),
    ("2025", 2025),
    ("2026", None),
    ("+1990", 1990),
    ("1.99e3", 1990),
    ("1995d", 1995),
    ("", None),
    (" ", None),
    (None, None),
]


def test_repair_year_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in YEAR_CASES], "t string")
    got = [r[0] for r in df.select(repair_year(F.col("t"))).collect()]
    assert got == [y for _, y in YEAR_CASES]


def test_candidate_keeps_out_of_range_values(spark):
    df = spark.createDataFrame([("19950",), ("ref 123456",), ("1995.5",), ("x",)], "t string")
    got = [r[0] for r in df.select(candidate_year(F.col("t"))).collect()]
    assert got == [19950.0, 1234.0, 1995.5, None]


def test_cutoff_drops_2020_to_2025_but_keeps_unknown_years(spark):
    def row(i, text):
        values = {"report_id": i, "ingested_at": dt.datetime(2020, 1, 1), "report_type": "Report", "year": text}
        return tuple(values.get(f.name) for f in RAW_SCHEMA.fields)

    raw = spark.createDataFrame([row(i, t) for i, (t, _) in enumerate(YEAR_CASES)], RAW_SCHEMA)
    kept = {r["report_id"] for r in clean_reports(raw).collect()}
    dropped = {i for i, (_, y) in enumerate(YEAR_CASES) if y is not None and y >= 2020}
    assert kept == set(range(len(YEAR_CASES))) - dropped
    assert len(type_reports(raw).columns) == 21


DATE_CASES = [
    ("Saturday, November 12, 2005.", dt.datetime(2005, 11, 12)),
    ("saturday, november 12, 2005.", dt.datetime(2005, 11, 12)),
    ("november 2, 2005", dt.datetime(2005, 11, 2)),
    ("Nov 12, 2005", dt.datetime(2005, 11, 12)),
    ("NOV 12, 2005", dt.datetime(2005, 11, 12)),
    ("2005-11-12", dt.datetime(2005, 11, 12)),
    ("1/2/2005", dt.datetime(2005, 1, 2)),
    ("12/31/1999", dt.datetime(1999, 12, 31)),
    ("  2004-02-29 ", dt.datetime(2004, 2, 29)),
    ("February 30, 2005", None),
    ("2005-02-29", None),
    ("13/1/2005", None),
    ("1/2/05", None),
    ("Sept 2, 2005", None),
    ("Nov 12 2005", None),
    ("2005-1-2", None),
    ("last autumn", None),
    ("unknown", None),
    (" ", None),
    (None, None),
]


def test_parse_submitted_date_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    out = df.select(parse_submitted_date(F.col("t")).alias("ts"))
    assert out.schema["ts"].dataType.simpleString() == "timestamp_ntz"
    assert [r[0] for r in out.collect()] == [d for _, d in DATE_CASES]


def _half_even_percent(a: int, b: int):
    if b == 0:
        return None
    x = Fraction(a * 1000, b)
    q, r = divmod(x.numerator, x.denominator)
    twice = 2 * r
    if twice > x.denominator or (twice == x.denominator and q % 2 == 1):
        q += 1
    return q / 10


@pytest.mark.parametrize("a,b,expected", [(1, 16, 6.2), (3, 16, 18.8), (0, 0, None), (1, 3, 33.3), (2, 3, 66.7), (5, 5, 100.0)])
def test_percent_1dp_known_values(spark, a, b, expected):
    got = spark.createDataFrame([(a, b)], "a long, b long").select(percent_1dp(F.col("a"), F.col("b"))).first()[0]
    assert got == expected


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 5000)), min_size=1, max_size=40))
def test_percent_1dp_matches_exact_rational_rounding(spark, pairs):
    pairs = [(min(a, b), max(a, b)) for a, b in pairs]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(percent_1dp(F.col("a"), F.col("b"))).collect()]
    assert got == [_half_even_percent(a, b) for a, b in pairs]


def test_decade_floors(spark):
    df = spark.createDataFrame([(1978,), (2019,), (2010,), (1870,), (None,)], "y long")
    assert [r[0] for r in df.select(decade(F.col("y"))).collect()] == [1970, 2010, 2010, 1870, None]
