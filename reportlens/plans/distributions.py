"""Distribution jobs: IQR fences and outliers of the repaired year, box plots, histogram, describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.operators import distributions as ds
from reportlens.plans.stages import Stages


def year_iqr_fences(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Quartiles, IQR and 1.5-IQR fences of the repaired year over typed reports (before the cutoff)."""
    st = stages or Stages(spark, base_dir)
    return ds.iqr_fences(st.typed(), "year", st.preset.fence_multiplier)


def year_outliers(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """How many typed years lie strictly outside the fences, their share and range; nothing is removed."""
    st = stages or Stages(spark, base_dir)
    return ds.outlier_summary(st.typed(), "year", st.preset.fence_multiplier)


def year_box_stats(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Box-plot statistics of the repaired year over typed reports."""
    st = stages or Stages(spark, base_dir)
    box = ds.box_stats(st.typed(), "year", (), st.preset.fence_multiplier)
    # A global aggregate over no values still yields one row: quartiles null, no outliers.
    return box.select(
        "q1", "median", "q3", "whisker_low", "whisker_high", F.coalesce("n_outliers", F.lit(0)).alias("n_outliers")
    )


def year_histogram(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Fifty equal-width bins of the repaired year over typed reports, with the IQR fences alongside."""
    st = stages or Stages(spark, base_dir)
    return ds.histogram(st.typed(), "year", st.preset.histogram_bins, st.preset.fence_multiplier)


def monthly_box_stats(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Per calendar month, box-plot statistics of the per-year report counts of that month.

    A year without reports in a month contributes nothing (not a zero), as in
    a box plot drawn from the observed year-month counts.
    """
    from reportlens.plans.crosstabs import year_month_counts

    st = stages or Stages(spark, base_dir)
    counts = year_month_counts(spark, base_dir, st)
    box = ds.box_stats(counts, "n", ("month", "month_num"), st.preset.fence_multiplier)
    return box.select(
        "month",
        F.col("month_num").cast("int").alias("month_num"),
        F.col("n_values").alias("n_years"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def year_outlier_rows(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Typed rows whose year lies strictly outside the IQR fences, with the side; nothing is removed.

    The outlying years form a table with one row per distinct repaired year
    (at most 226, the valid range), so it is broadcast into the join with
    the rows.
    """
    st = stages or Stages(spark, base_dir)
    typed = st.typed()
    sides = ds.outlier_values(typed, "year", st.preset.fence_multiplier).withColumnRenamed("v", "year")
    return typed.select("report_id", "ingested_at", "year").join(F.broadcast(sides), "year").select(
        "report_id", "ingested_at", "year", "side"
    )


def describe_clean(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Count, mean, sample deviation (year only), min, quartiles and max of year and submission date.

    Submission dates are measured in seconds since 1970-01-01 without a time zone.
    """
    clean = (stages or Stages(spark, base_dir)).clean()
    parts = []
    for name, col, with_std in (
        ("year", F.col("year"), True),
        ("submitted_ts", ds.epoch_seconds(F.col("submitted_ts")), False),
    ):
        freq = ds.value_frequencies(clean.select(col.alias("x")), "x")
        n, mean, std = ds.exact_moments(freq)
        q = F.percentile(F.col("v"), F.array(*[F.lit(p) for p in ds.QUARTILES]), F.col("c"))
        row = freq.agg(
            F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
            mean,
            (std if with_std else F.lit(None).cast("double")).alias("std"),
            F.min("v").cast("double").alias("min"),
            q.alias("_q"),
            F.max("v").cast("double").alias("max"),
        )
        parts.append(
            row.select(
                F.lit(name).alias("column_name"),
                "n",
                "mean",
                "std",
                "min",
                F.col("_q")[0].alias("p25"),
                F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p75"),
                "max",
            )
        )
    return parts[0].unionByName(parts[1])


def approx_year_quartiles(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Approximate quartiles of the repaired year over typed reports, from a mergeable sketch."""
    st = stages or Stages(spark, base_dir)
    q = ds.approx_quantiles(st.typed(), "year", accuracy=st.preset.approx_accuracy)
    # A global aggregate over no values yields n = 0 and a null sketch result.
    return q.select(
        F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].cast("bigint").alias("q1"),
        F.col("_q")[1].cast("bigint").alias("median"),
        F.col("_q")[2].cast("bigint").alias("q3"),
    )


def approx_submitted_quartiles(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Approximate quartiles of the parsed submission date per state, over clean reports."""
    st = stages or Stages(spark, base_dir)
    clean = st.clean().where(F.col("state").isNotNull())
    q = ds.approx_quantiles(clean, "submitted_ts", ("state",), accuracy=st.preset.approx_accuracy)
    return q.select(
        "state",
        F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
