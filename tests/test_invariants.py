"""Invariants that hold between jobs on real loads, whatever the data: cells add up, percents close, splits agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reportlens.functions import strip_ws
from reportlens.plans import cleaning, crosstabs, distributions, profiles
from reportlens.plans.catalog import JOBS
from reportlens.plans.stages import Stages


def total(df, column: str = "n") -> int:
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def load(request):
    import os

    from compare import data_dir

    base = f"{data_dir()}/{request.param}"
    if not os.path.exists(f"{base}/sighting_reports.parquet"):
        pytest.skip(f"no tables in {base}")
    return base


def test_histogram_bins_hold_every_known_year(spark, load):
    hist = distributions.year_histogram(spark, load)
    known = Stages(spark, load).typed().where(F.col("year").isNotNull()).count()
    assert total(hist) == known


def test_crosstab_cells_hold_every_row_with_listed_labels(spark, load):
    st = Stages(spark, load)
    clean = st.clean()
    seasons = [r.label for r in st.label_orders().where("domain = 'season'").collect()]
    months = [r.label for r in st.label_orders().where("domain = 'month'").collect()]
    with_state = clean.where(F.col("state").isNotNull())
    assert total(crosstabs.state_season_crosstab(spark, load)) == with_state.where(F.col("season").isin(seasons)).count()
    assert total(crosstabs.state_month_crosstab(spark, load)) == with_state.where(F.col("month").isin(months)).count()
    both = clean.where(F.col("season").isin(seasons) & F.col("report_class").isNotNull()).count()
    assert total(crosstabs.season_class_crosstab(spark, load)) == both


def test_row_percents_close_to_100(spark, load):
    rows = crosstabs.top_state_class_percent(spark, load).where("pct_class_a IS NOT NULL").collect()
    for r in rows:
        assert r.pct_class_a + r.pct_class_b == pytest.approx(100.0)
    shares = crosstabs.class_share(spark, load).collect()
    if shares:
        assert sum(r.pct for r in shares) == pytest.approx(100.0, abs=0.05 * len(shares))


def test_folding_spellings_keeps_every_report(spark, load):
    exact = crosstabs.state_class_share(spark, load)
    folded = crosstabs.normalised_state_class_share(spark, load)
    assert total(folded, "total") == total(exact, "total")
    assert folded.count() <= exact.count()
    variants = profiles.label_variants(spark, load).where("column_name = 'state'")
    folded_away = variants.count() - variants.select("normalised").distinct().count()
    spellings = Stages(spark, load).clean().where(F.col("state").isNotNull()).select("state").distinct().count()
    names = (
        Stages(spark, load).clean().where(F.col("state").isNotNull()).select(F.lower(strip_ws(F.col("state")))).distinct().count()
    )
    assert spellings - folded_away == names


def test_revisions_count_every_version_after_the_first(spark, load):
    revisions = cleaning.report_revisions(spark, load)
    repeated = cleaning.duplicate_reports(spark, load)
    expected = repeated.agg(F.coalesce(F.sum(F.col("n_versions") - 1), F.lit(0))).first()[0]
    assert revisions.count() == expected
    assert revisions.where("version < 2 OR previous_ingested_at >= ingested_at").count() == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, load):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                (
                    sorted(map(tuple, crosstabs.state_class_share(spark, load).collect())),
                    sorted(map(tuple, cleaning.report_revisions(spark, load).collect())),
                )
            )
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _unpartitioned_windows_over_rows(node) -> list[str]:
    """Windows without a partition whose input reaches a table without an aggregate or limit on the way."""
    found = []

    def reaches_rows(n) -> bool:
        name = n.nodeName()
        if name in ("Aggregate", "GlobalLimit", "Deduplicate"):
            return False
        children = n.children()
        if children.size() == 0:
            return name in ("LogicalRelation", "LocalRelation", "LogicalRDD", "StreamingRelation")
        return any(reaches_rows(children.apply(i)) for i in range(children.size()))

    def walk(n) -> None:
        if n.nodeName() == "Window" and n.partitionSpec().size() == 0 and reaches_rows(n.child()):
            found.append(n.toString()[:200])
        children = n.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(node)
    return found


STREAMS = {"stream_clean_reports", "stream_state_class_counts", "stream_ingest_day_counts", "stream_current_reports"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - STREAMS))
def test_no_unpartitioned_window_over_rows(spark, sf_tiny, name):
    plan = JOBS[name](spark, sf_tiny)._jdf.queryExecution().optimizedPlan()
    assert not _unpartitioned_windows_over_rows(plan)


def test_window_check_flags_a_global_window_over_rows(spark, sf_tiny):
    from pyspark.sql import Window

    raw = Stages(spark, sf_tiny).raw()
    ranked = raw.select("report_id", F.row_number().over(Window.orderBy("ingested_at")).alias("rn"))
    assert _unpartitioned_windows_over_rows(ranked._jdf.queryExecution().optimizedPlan())
    counted = raw.groupBy("state").count().select("state", F.row_number().over(Window.orderBy("count")).alias("rn"))
    assert not _unpartitioned_windows_over_rows(counted._jdf.queryExecution().optimizedPlan())
