"""Every named job of the library, by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reportlens.plans import cleaning, crosstabs, distributions, hypotheses, profiles, report, studies, trends
from reportlens.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # cleaning and versions
    "typed_reports": cleaning.typed_reports,
    "clean_reports": cleaning.clean_reports,
    "dated_reports": cleaning.dated_reports,
    "current_reports": cleaning.current_reports,
    "duplicate_reports": cleaning.duplicate_reports,
    "quarantine_reports": cleaning.quarantine_reports,
    "compact_clean_reports": cleaning.compact_clean_reports,
    "upsert_clean_reports": cleaning.upsert_clean_reports,
    "backfilled_reports": cleaning.backfilled_reports,
    "report_revisions": cleaning.report_revisions,
    "revision_field_counts": cleaning.revision_field_counts,
    "followup_answers": cleaning.followup_answers,
    # profiling and audits
    "stage_shapes": profiles.stage_shapes,
    "schema_profile": profiles.schema_profile,
    "null_profile": profiles.null_profile,
    "null_rate_selected": profiles.null_rate_selected,
    "sparse_columns": profiles.sparse_columns,
    "non_numeric_years": profiles.non_numeric_years,
    "non_numeric_year_examples": profiles.non_numeric_year_examples,
    "year_range_violations": profiles.year_range_violations,
    "year_range": profiles.year_range,
    "date_parse_rate": profiles.date_parse_rate,
    "filter_impact": profiles.filter_impact,
    "year_text_repairs": profiles.year_text_repairs,
    "date_parse_failures": profiles.date_parse_failures,
    "head_rows": profiles.head_rows,
    "tail_rows": profiles.tail_rows,
    "audit_report": profiles.audit_report,
    "label_variants": profiles.label_variants,
    "late_arrivals": profiles.late_arrivals,
    # frequencies and contingency tables
    "category_counts": crosstabs.category_counts,
    "season_counts": crosstabs.season_counts,
    "month_counts": crosstabs.month_counts,
    "top_month": crosstabs.top_month,
    "top_states": crosstabs.top_states,
    "yearly_counts": crosstabs.yearly_counts,
    "year_month_counts": crosstabs.year_month_counts,
    "decade_counts": crosstabs.decade_counts,
    "label_counts": crosstabs.label_counts,
    "class_share": crosstabs.class_share,
    "off_domain_labels": crosstabs.off_domain_labels,
    "top_state_reports": crosstabs.top_state_reports,
    "season_class_crosstab": crosstabs.season_class_crosstab,
    "top_state_season_crosstab": crosstabs.top_state_season_crosstab,
    "top_state_class_share": crosstabs.top_state_class_share,
    "top_state_class_percent": crosstabs.top_state_class_percent,
    "state_season_crosstab": crosstabs.state_season_crosstab,
    "state_class_share": crosstabs.state_class_share,
    "state_month_crosstab": crosstabs.state_month_crosstab,
    "normalised_state_class_share": crosstabs.normalised_state_class_share,
    "yearly_class_counts": crosstabs.yearly_class_counts,
    "state_year_counts": crosstabs.state_year_counts,
    "class_by_decade": crosstabs.class_by_decade,
    "state_summary": crosstabs.state_summary,
    # distributions
    "describe_clean": distributions.describe_clean,
    "year_iqr_fences": distributions.year_iqr_fences,
    "year_outliers": distributions.year_outliers,
    "year_box_stats": distributions.year_box_stats,
    "year_histogram": distributions.year_histogram,
    "monthly_box_stats": distributions.monthly_box_stats,
    "year_outlier_rows": distributions.year_outlier_rows,
    "approx_year_quartiles": distributions.approx_year_quartiles,
    "approx_submitted_quartiles": distributions.approx_submitted_quartiles,
    # temporal statistics and hypotheses
    "yearly_timeline": hypotheses.yearly_timeline,
    "yearly_count_stats": hypotheses.yearly_count_stats,
    "peak_trough_years": hypotheses.peak_trough_years,
    "era_comparison": hypotheses.era_comparison,
    "cohort_class_rate": hypotheses.cohort_class_rate,
    "seasonal_share": hypotheses.seasonal_share,
    "hypothesis_report": hypotheses.hypothesis_report,
    # statistical studies
    "hypothesis_tests": studies.hypothesis_tests,
    "bear_report_correlation": studies.bear_report_correlation,
    "media_report_lags": studies.media_report_lags,
    "year_completeness": studies.year_completeness,
    "class_a_odds": studies.class_a_odds,
    "class_terms": studies.class_terms,
    "report_waves": trends.report_waves,
    "era_breaks": trends.era_breaks,
    "place_spread": trends.place_spread,
    # the whole report
    "full_report": report.full_report,
    # streaming
    "stream_clean_reports": streams.stream_clean_reports,
    "stream_state_class_counts": streams.stream_state_class_counts,
    "stream_ingest_day_counts": streams.stream_ingest_day_counts,
    "stream_current_reports": streams.stream_current_reports,
}
