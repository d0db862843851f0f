"""Temporal statistics and the three hypothesis checks.

1. Reports rose after the internet spread: counts by era and the peak year.
2. Reports track bear populations: class A share in high- and low-bear states.
3. Reports follow outdoor seasons: the Summer + Fall share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.operators import comparisons as cp
from reportlens.plans.stages import Stages


def yearly_timeline(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Reports per year from 1950 on, flagged from the 1995 marker; years without reports are absent."""
    st = stages or Stages(spark, base_dir)
    counts = cp.yearly_counts(st.dated().where(F.col("year") >= F.lit(st.preset.timeline_start_year)))
    return counts.select("year", "n", (F.col("year") >= F.lit(st.preset.marker_year)).alias("from_marker"))


def yearly_count_stats(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Mean, median, max and min of yearly report counts from 1990 on (observed years only)."""
    st = stages or Stages(spark, base_dir)
    counts = cp.yearly_counts(st.dated().where(F.col("year") >= F.lit(st.preset.stats_start_year)))
    return cp.count_stats(counts)


def peak_trough_years(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Peak and trough years from 1990 on and the peak year overall; ties go to the earliest year."""
    st = stages or Stages(spark, base_dir)
    counts = cp.yearly_counts(st.dated())
    since = F.col("year") >= F.lit(st.preset.stats_start_year)
    p_year, p_n = cp.peak("year", since)
    t_year, t_n = cp.trough("year", since)
    a_year, a_n = cp.peak("year")
    return counts.agg(
        p_year.alias("peak_year_1990"),
        p_n.alias("peak_count_1990"),
        t_year.alias("trough_year_1990"),
        t_n.alias("trough_count_1990"),
        a_year.alias("peak_year_all"),
        a_n.alias("peak_count_all"),
    )


def era_comparison(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Reports before 1995, in 1995-2009 and from 2010, with the peak year and its count."""
    st = stages or Stages(spark, base_dir)
    counts = cp.yearly_counts(st.dated())
    lo, hi = st.preset.era_breaks
    y, n = F.col("year"), F.col("n")
    p_year, p_n = cp.peak("year")
    return counts.agg(
        F.coalesce(F.sum(F.when(y < F.lit(lo), n)), F.lit(0)).cast("bigint").alias("n_before_1995"),
        F.coalesce(F.sum(F.when((y >= F.lit(lo)) & (y < F.lit(hi)), n)), F.lit(0)).cast("bigint").alias("n_1995_2009"),
        F.coalesce(F.sum(F.when(y >= F.lit(hi), n)), F.lit(0)).cast("bigint").alias("n_from_2010"),
        p_year.alias("peak_year"),
        p_n.alias("peak_count"),
    )


def cohort_class_rate(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Class A share of class A and B reports per named group of states, pooled over the group."""
    st = stages or Stages(spark, base_dir)
    return cp.cohort_class_rate(st.clean(), st.state_cohorts())


def seasonal_share(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Summer and Fall reports against all other known seasons, as counts and percents."""
    st = stages or Stages(spark, base_dir)
    share = cp.label_set_share(st.clean(), "season", st.preset.summer_fall)
    return share.select(
        F.col("n_in").alias("n_summer_fall"),
        "n_other",
        "n_total",
        F.col("pct_in").alias("pct_summer_fall"),
        "pct_other",
    )


def hypothesis_report(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """The three hypothesis checks as (metric, value) rows."""
    st = stages or Stages(spark, base_dir)
    era = era_comparison(spark, base_dir, st)
    season = seasonal_share(spark, base_dir, st)
    cohort = cohort_class_rate(spark, base_dir, st)

    def melt(df: DataFrame, names: list[str]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in names])
        return df.select(F.inline(cells))

    cohort_rows = cohort.select(
        F.inline(
            F.array(
                F.struct(F.concat("cohort", F.lit("_n_rows")).alias("metric"), F.col("n_rows").cast("double").alias("value")),
                F.struct(
                    F.concat("cohort", F.lit("_n_class_a")).alias("metric"), F.col("n_class_a").cast("double").alias("value")
                ),
                F.struct(F.concat("cohort", F.lit("_pct_class_a")).alias("metric"), F.col("pct_class_a").alias("value")),
            )
        )
    )
    return (
        melt(era, ["n_before_1995", "n_1995_2009", "n_from_2010", "peak_year", "peak_count"])
        .unionByName(cohort_rows)
        .unionByName(melt(season, ["n_summer_fall", "n_other", "n_total", "pct_summer_fall", "pct_other"]))
    )
