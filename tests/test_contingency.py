"""Crosstabs, label domains, top-k and frequency operators on hand-made rows with nulls and ties."""

from __future__ import annotations

from pyspark.sql import Row

from reportlens.operators import contingency as ct
from reportlens.operators import frequencies as fq
from reportlens.plans import crosstabs


def test_crosstab_fixed_columns(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "x"), (None, "x"), ("b", None)]
    df = spark.createDataFrame(rows, "r string, c string").where("r is not null")
    labels = [("x", 1), ("y", 2), ("z", 3)]
    got = {(r.r, r.c): r.n for r in ct.crosstab_long(df, "r", "c", labels, absent_label="null").collect()}
    assert got == {("a", "x"): 1, ("a", "y"): 1, ("a", "z"): None, ("b", "x"): 1, ("b", "y"): 0, ("b", "z"): None}
    zero = {(r.r, r.c): r.n for r in ct.crosstab_long(df, "r", "c", labels, absent_label="zero").collect()}
    assert zero[("a", "z")] == 0


def test_weighted_crosstab_equals_row_crosstab(spark):
    rows = [("s1", "Summer")] * 3 + [("s1", "Fall"), ("s2", "Winter"), ("s2", None)]
    df = spark.createDataFrame(rows, "state string, season string")
    labels = [("Spring", 1), ("Summer", 2), ("Fall", 3), ("Winter", 4)]
    cells = df.groupBy("state", "season").count().withColumnRenamed("count", "n")
    by_rows = ct.crosstab_long(df, "state", "season", labels).collect()
    by_cells = ct.crosstab_long(cells, "state", "season", labels, weight="n").collect()
    assert sorted(by_rows) == sorted(by_cells)


def test_top_k_ties_do_not_extend(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,), (None,), (None,)], "label string")
    assert [tuple(r) for r in fq.top_k(df, "label", 1).collect()] == [(1, "a", 2)]
    assert [r.label for r in fq.top_k(df, "label", 3).orderBy("rank").collect()] == ["a", "b", "c"]


def test_counts_on_domain_absent_label_is_null(spark):
    df = spark.createDataFrame([("Summer",), ("Summer",), ("Unknown",), (None,)], "season string")
    domain = spark.createDataFrame([("Spring", 1), ("Summer", 2)], "label string, ordinal int")
    got = {r.season: r.n for r in fq.counts_on_domain(df, "season", domain).collect()}
    assert got == {"Spring": None, "Summer": 2}


def test_class_share_denominator_includes_class_c(spark):
    rows = [Row(state="s", report_class=c) for c in ["Class A"] * 3 + ["Class B"] * 2 + ["Class C", None]]
    df = spark.createDataFrame(rows)
    got = ct.crosstab_total_share(df, "state").first()
    assert (got.class_a, got.class_b, got.class_c, got.total, got.pct_class_a) == (3, 2, 1, 6, 50.0)
    pct = ct.row_percent_ab(df, "state").first()
    assert pct.pct_class_a == 60.0 and pct.pct_class_b == 40.0


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(f"s{i % 7}", ["Class A", "Class B", "Class C", None][i % 4]) for i in range(500)]
    df = spark.createDataFrame(rows, "state string, report_class string")
    one = sorted(ct.crosstab_total_share(df.repartition(1)).collect())
    many = sorted(ct.crosstab_total_share(df.repartition(13, "report_class")).collect())
    assert one == many


def write_load(spark, folder, reports):
    """A small load folder: report rows given as (state, class, month), plus the month and season orders."""
    import datetime as dt

    from reportlens.schema import MONTH_NAMES, RAW_FIELDS, RAW_SCHEMA
    from reportlens.sources.tables import LABEL_ORDERS_SCHEMA, STATE_COHORTS_SCHEMA

    rows = []
    for i, (state, cls, month) in enumerate(reports):
        values = {
            "report_id": i,
            "ingested_at": dt.datetime(2001, 1, 1) + dt.timedelta(hours=i),
            "report_type": "Report",
            "report_class": cls,
            "year": "1999",
            "month": month,
            "state": state,
        }
        rows.append(tuple(values.get(name) for name, _ in RAW_FIELDS))
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{folder}/sighting_reports.parquet")
    seasons = [("season", s, i) for i, s in enumerate(["Spring", "Summer", "Fall", "Winter"], start=1)]
    months = [("month", m, i) for i, m in enumerate(MONTH_NAMES, start=1)]
    spark.createDataFrame(seasons + months, LABEL_ORDERS_SCHEMA).write.parquet(f"{folder}/label_orders.parquet")
    spark.createDataFrame([("high_bear", "Ohio")], STATE_COHORTS_SCHEMA).write.parquet(f"{folder}/state_cohorts.parquet")


def test_folded_state_share_names_and_ties(spark, scratch):
    from reportlens.plans.crosstabs import normalised_state_class_share

    reports = (
        [("Ohio", "Class A", None)] * 2
        + [("ohio ", "Class B", None)] * 2  # ties with "Ohio" on rows: the smaller spelling names the row
        + [("\tOHIO", None, None)]  # a spelling whose rows have no class still counts as a spelling
        + [("Utah", "Class C", None), ("UTAH", None, None), ("UTAH", None, None)]  # the name has no known class
        + [("Iowa", None, None)]  # no known class at all: no row
    )
    write_load(spark, scratch, reports)
    got = {r.state: tuple(r)[1:] for r in normalised_state_class_share(spark, scratch).collect()}
    assert got == {
        "Ohio": (3, 2, 2, 0, 4, 50.0, 2, 100.0),
        "UTAH": (2, 0, 0, 1, 1, 0.0, 0, None),
    }


def test_state_month_crosstab_zero_fills_exact_months(spark, scratch):
    from reportlens.plans.crosstabs import state_month_crosstab

    reports = [("Ohio", "Class A", "May"), ("Ohio", "Class B", "may"), ("Utah", None, "December"), ("Utah", None, None)]
    write_load(spark, scratch, reports)
    got = {(r.state, r.month): (r.month_num, r.n) for r in state_month_crosstab(spark, scratch).collect()}
    assert len(got) == 24
    assert got[("Ohio", "May")] == (5, 1) and got[("Utah", "December")] == (12, 1)
    assert sum(n for _, n in got.values()) == 2


def test_crosstabs_without_labels_are_empty(spark, sf_tiny, scratch):
    for table in ("sighting_reports", "label_orders"):
        rows = spark.read.parquet(f"{sf_tiny}/{table}.parquet")
        (rows.limit(0) if table == "label_orders" else rows).write.parquet(f"{scratch}/{table}.parquet")
    for job in (
        crosstabs.season_class_crosstab,
        crosstabs.state_month_crosstab,
        crosstabs.top_state_season_crosstab,
        crosstabs.state_season_crosstab,
    ):
        found = job(spark, scratch)
        assert found.columns == job(spark, sf_tiny).columns and found.count() == 0
