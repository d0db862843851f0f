"""Plan properties: column pruning, no Python in the data path, no shuffle in cleaning, broadcast only bounded sides."""

from __future__ import annotations

import pytest

from reportlens.plans import cleaning, crosstabs, distributions
from reportlens.plans.catalog import JOBS

# Jobs that write tables or run streams execute while being built; their plans are checked elsewhere.
SIDE_EFFECTS = {
    "clean_reports",
    "dated_reports",
    "current_reports",
    "quarantine_reports",
    "report_revisions",
    "revision_field_counts",
    "upsert_clean_reports",
    "full_report",
    "stream_clean_reports",
    "stream_state_class_counts",
    "stream_ingest_day_counts",
    "stream_current_reports",
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - SIDE_EFFECTS))
def test_no_python_evaluation(spark, sf_tiny, name):
    plan = plan_text(JOBS[name](spark, sf_tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_cleaning_has_no_shuffle(spark, sf_tiny):
    plan = plan_text(cleaning.typed_reports(spark, sf_tiny))
    assert "Exchange" not in plan


def test_analysis_reads_only_needed_columns(spark, sf_tiny):
    df = crosstabs.top_state_class_share(spark, sf_tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "observed" not in plan and "title" not in plan
    assert "EqualTo(report_type,Report)" in plan


def test_top_k_branch_and_table_share_one_scan(spark, sf_tiny):
    df = crosstabs.top_state_class_share(spark, sf_tiny)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final


def test_outlier_rows_broadcast_bounded_year_table(spark, sf_tiny):
    plan = plan_text(distributions.year_outlier_rows(spark, sf_tiny))
    assert "BroadcastHashJoin" in plan
