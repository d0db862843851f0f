"""Comparisons across eras, cohorts and seasons, and statistics of yearly counts.

Yearly counts are a grouped count (one row per observed year, never a filled
calendar), so every statistic over them works on a table bounded by the
number of distinct years.  Group comparisons aggregate the rows first and
join the small aggregates to the group definitions afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlens.functions import ratio_percent
from reportlens.schema import CLASS_A, CLASS_B


def yearly_counts(dated: DataFrame, year: str = "year") -> DataFrame:
    """(year, n) for every year that occurs."""
    return dated.where(F.col(year).isNotNull()).groupBy(year).agg(F.count(F.lit(1)).alias("n"))


def count_stats(counts: DataFrame) -> DataFrame:
    """n_years, mean, median, max and min of the ``n`` column (no rows: n_years 0, rest null)."""
    return counts.agg(
        F.count(F.lit(1)).alias("n_years"),
        F.avg(F.col("n").cast("double")).alias("mean_count"),
        F.percentile(F.col("n"), F.lit(0.5)).alias("median_count"),
        F.max("n").alias("max_count"),
        F.min("n").alias("min_count"),
    )


def peak(key: str = "year", where: Column | None = None) -> tuple[Column, Column]:
    """(peak key, peak count) aggregate columns over (key, n) rows; ties go to the smallest key.

    ``where`` restricts the rows considered, so several peaks can share one pass.
    """
    keep = F.lit(True) if where is None else where
    by = F.struct((-F.col("n")).alias("neg_n"), F.col(key).alias("k"))
    return F.min_by(F.col(key), F.when(keep, by)), F.max(F.when(keep, F.col("n")))


def trough(key: str = "year", where: Column | None = None) -> tuple[Column, Column]:
    """(trough key, trough count) aggregate columns over (key, n) rows; ties go to the smallest key."""
    keep = F.lit(True) if where is None else where
    by = F.struct(F.col("n").alias("n"), F.col(key).alias("k"))
    return F.min_by(F.col(key), F.when(keep, by)), F.min(F.when(keep, F.col("n")))


def era_counts(dated: DataFrame, breaks: Sequence[int], year: str = "year") -> list:
    """Aggregate columns counting rows before the first break, between breaks and from the last."""
    y = F.col(year)
    cols = [F.count_if(y < F.lit(breaks[0]))]
    for lo, hi in zip(breaks, breaks[1:]):
        cols.append(F.count_if((y >= F.lit(lo)) & (y < F.lit(hi))))
    cols.append(F.count_if(y >= F.lit(breaks[-1])))
    return cols


def cohort_class_rate(clean: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Class A share of class A and B rows per cohort of states, pooled over the cohort.

    Rows are first counted per state (a partial aggregate, so a hot state
    costs one row per task); the per-state counts then meet the cohort table,
    whose left side keeps a cohort with no rows.  A state listed in two
    cohorts counts in both.
    """
    cls = F.col("report_class")
    per_state = (
        clean.where(cls.isin(CLASS_A, CLASS_B) & F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(cls == F.lit(CLASS_A)).alias("_a"))
    )
    members = cohorts.select("cohort", "state").distinct()
    joined = members.join(per_state, "state", "left")
    agg = joined.groupBy("cohort").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("n_class_a"),
    )
    return agg.select("cohort", "n_rows", "n_class_a", ratio_percent(F.col("n_class_a"), F.col("n_rows")).alias("pct_class_a"))


def label_set_share(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Rows with ``column`` in ``labels`` against every other non-null value, as counts and percents."""
    c = F.col(column)
    agg = df.where(c.isNotNull()).agg(
        F.count_if(c.isin(list(labels))).alias("n_in"), F.count(F.lit(1)).alias("n_total")
    )
    return agg.select(
        "n_in",
        (F.col("n_total") - F.col("n_in")).alias("n_other"),
        "n_total",
        ratio_percent(F.col("n_in"), F.col("n_total")).alias("pct_in"),
        ratio_percent(F.col("n_total") - F.col("n_in"), F.col("n_total")).alias("pct_other"),
    )
