"""The complete report of one load: cleaning, profiling, contingency, temporal and hypothesis results.

The raw table is read for the audit, the null profile and its categories, and once to
write the typed stage's analysis columns (no narrative text) as a Parquet table
below the shared folder.  Every analysis then reads that narrow table, so
the repairs run once and a lost executor re-reads files instead of
recomputing the cleaning.  The result is one long table:

    section, key, metric, value

where ``key`` identifies the row within a section (a state, a season and
class, a bin...) and ``value`` is numeric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportlens.plans import crosstabs, distributions, hypotheses, profiles
from reportlens.plans.stages import Stages
from reportlens.schema import ANALYSIS_COLUMNS
from reportlens.session import run_dir, write_table

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


def to_long(df: DataFrame, section: str, keys: Sequence[str] = ()) -> DataFrame:
    """Reshape a result into (section, key, metric, value) rows: one per numeric cell."""
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]) if keys else F.lit(None)
    metrics = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, _NUMERIC)]
    stamps = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, T.TimestampNTZType)]
    cells = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    cells += [
        F.struct(
            F.lit(m).alias("metric"),
            F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(m)).cast("double").alias("value"),
        )
        for m in stamps
    ]
    return df.select(F.lit(section).alias("section"), key.cast("string").alias("key"), F.inline(F.array(*cells)))


def full_report(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Run the whole report over the tables in ``base_dir``."""
    st = Stages(spark, base_dir)
    root = output or run_dir(spark, "full_report")
    typed = write_table(st.typed().select(*ANALYSIS_COLUMNS), f"{root}/typed_analysis")
    an = st.with_typed(typed)

    sections = [
        to_long(profiles.audit_report(spark, base_dir, st), "audit", ["metric"]),
        to_long(profiles.null_profile(spark, base_dir, st), "null_profile", ["column_name"]),
        to_long(crosstabs.category_counts(spark, base_dir, an), "category_counts", ["stage", "column_name", "value"]),
        to_long(distributions.year_iqr_fences(spark, base_dir, an), "year_iqr_fences"),
        to_long(distributions.year_outliers(spark, base_dir, an), "year_outliers"),
        to_long(distributions.year_box_stats(spark, base_dir, an), "year_box_stats"),
        to_long(distributions.year_histogram(spark, base_dir, an), "year_histogram", ["bin"]),
        to_long(distributions.describe_clean(spark, base_dir, an), "describe_clean", ["column_name"]),
        to_long(crosstabs.top_states(spark, base_dir, an), "top_states", ["state"]),
        to_long(crosstabs.decade_counts(spark, base_dir, an), "decade_counts", ["decade"]),
        to_long(crosstabs.top_state_class_share(spark, base_dir, an), "top_state_class_share", ["state"]),
        to_long(crosstabs.season_class_crosstab(spark, base_dir, an), "season_class_crosstab", ["season", "report_class"]),
        to_long(crosstabs.top_state_season_crosstab(spark, base_dir, an), "top_state_season_crosstab", ["state", "season"]),
        to_long(crosstabs.top_state_class_percent(spark, base_dir, an), "top_state_class_percent", ["state"]),
        to_long(crosstabs.class_share(spark, base_dir, an), "class_share", ["report_class"]),
        to_long(crosstabs.season_counts(spark, base_dir, an), "season_counts", ["season"]),
        to_long(crosstabs.month_counts(spark, base_dir, an), "month_counts", ["month"]),
        to_long(hypotheses.yearly_count_stats(spark, base_dir, an), "yearly_count_stats"),
        to_long(hypotheses.yearly_timeline(spark, base_dir, an), "yearly_timeline", ["year"]),
        to_long(distributions.monthly_box_stats(spark, base_dir, an), "monthly_box_stats", ["month"]),
        to_long(hypotheses.peak_trough_years(spark, base_dir, an), "peak_trough_years"),
        to_long(hypotheses.hypothesis_report(spark, base_dir, an), "hypotheses", ["metric"]),
    ]
    out = sections[0]
    for part in sections[1:]:
        out = out.unionByName(part)
    return out
