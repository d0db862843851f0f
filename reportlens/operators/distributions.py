"""Distribution statistics: exact quantiles, IQR fences, box plots, histograms, describe.

Exact quantiles are computed from a (value, count) table rather than from the
rows: a grouped count with map-side partial aggregation reduces any number of
rows to one row per distinct value, and ``percentile(value, p, count)`` then
interpolates linearly between order statistics (position ``(n - 1) p``).
For the columns analysed here the distinct values are bounded by the calendar
(repaired years lie in 1800..2025, submission dates are days), so the
per-group work is small however many rows there are.  For measurements with
unbounded distinct values use ``approx_quantiles``, a mergeable sketch.

Statistics that need the quantiles of their own group (fences, whiskers,
outlier counts) use window aggregates over the (value, count) table, so the
group's scalars meet its values without a join against a one-row table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp, as bigint."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def value_frequencies(df: DataFrame, column: str, groups: Sequence[str] = (), value: str = "v") -> DataFrame:
    """(groups..., v, c): each distinct non-null value of ``column`` with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*groups, F.col(column).alias(value))
        .agg(F.count(F.lit(1)).alias("c"))
    )


def _pct(ps: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(p)) for p in ps])


def with_quartile_fences(freq: DataFrame, groups: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Add q1, median, q3, lower_fence and upper_fence of each group to every (value, count) row."""
    w = Window.partitionBy(*groups)
    q = F.percentile(F.col("v"), _pct(QUARTILES), F.col("c")).over(w)
    out = freq.withColumn("_q", q).select(
        *freq.columns,
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return out.withColumn("lower_fence", F.col("q1") - F.lit(k) * iqr).withColumn(
        "upper_fence", F.col("q3") + F.lit(k) * iqr
    )


def iqr_fences(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """One row: n, q1, q3, iqr and fences at ``k`` IQR; all but n null when there are no values."""
    freq = value_frequencies(df, column)
    q = F.percentile(F.col("v"), _pct((0.25, 0.75)), F.col("c"))
    stats = freq.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n"), q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return stats.select(
        "n",
        q1.alias("q1"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper_fence"),
    )


def outlier_summary(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """One row: values strictly below / above the fences, their share and range."""
    f = with_quartile_fences(value_frequencies(df, column), k=k)
    low = F.col("v") < F.col("lower_fence")
    high = F.col("v") > F.col("upper_fence")
    agg = f.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("_n"),
        F.coalesce(F.sum(F.when(low, F.col("c"))), F.lit(0)).cast("bigint").alias("n_low"),
        F.coalesce(F.sum(F.when(high, F.col("c"))), F.lit(0)).cast("bigint").alias("n_high"),
        F.min(F.when(low | high, F.col("v"))).alias("min_outlier"),
        F.max(F.when(low | high, F.col("v"))).alias("max_outlier"),
    )
    n_out = F.col("n_low") + F.col("n_high")
    return agg.select(
        "n_low",
        "n_high",
        n_out.alias("n_outliers"),
        F.when(F.col("_n") > 0, n_out.cast("double") / F.col("_n").cast("double") * F.lit(100.0)).alias(
            "pct_outliers"
        ),
        "min_outlier",
        "max_outlier",
    )


def box_stats(df: DataFrame, column: str, groups: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Box-plot statistics per group: quartiles, whiskers and the outlier count.

    A whisker is the furthest data value inside its fence but never inside the
    box: ``least(q1, min value >= lower fence)`` and
    ``greatest(q3, max value <= upper fence)``.
    """
    f = with_quartile_fences(value_frequencies(df, column, groups), groups, k)
    v = F.col("v")
    out_of_fence = (v < F.col("lower_fence")) | (v > F.col("upper_fence"))
    agg = f.groupBy(*groups).agg(
        F.sum("c").cast("bigint").alias("n_values"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("_in_low"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("_in_high"),
        F.coalesce(F.sum(F.when(out_of_fence, F.col("c"))), F.lit(0)).cast("bigint").alias("n_outliers"),
    )
    return agg.select(
        *groups,
        "n_values",
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_in_low").cast("double")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_in_high").cast("double")).alias("whisker_high"),
        "n_outliers",
    )


def outlier_values(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """(v, side): each distinct value strictly outside the fences, ``low`` or ``high``."""
    f = with_quartile_fences(value_frequencies(df, column), k=k)
    side = F.when(F.col("v") < F.col("lower_fence"), F.lit("low")).when(
        F.col("v") > F.col("upper_fence"), F.lit("high")
    )
    return f.select("v", side.alias("side")).where(F.col("side").isNotNull())


def histogram(df: DataFrame, column: str, bins: int = 50, k: float = 1.5) -> DataFrame:
    """Equal-width bins of ``column`` with counts, empty bins included, and the IQR fences.

    With lo and hi the minimum and maximum (widened by 0.5 each way when
    equal), bin b covers [lo + (b-1)(hi-lo)/bins, lo + b(hi-lo)/bins); the last
    bin also takes hi.  A value's bin is first estimated by division and then
    checked against those exact edge expressions, so counts agree with the
    reported edges.  No rows when there are no values.
    """
    freq = value_frequencies(df, column)
    w = Window.partitionBy()
    lo0, hi0 = F.min("v").over(w).cast("double"), F.max("v").over(w).cast("double")
    spread = freq.select("v", "c", lo0.alias("_lo0"), hi0.alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    spread = spread.select(
        "v",
        "c",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"),
    )

    def edge(b: Column) -> Column:
        return F.col("lo") + (b - F.lit(1)).cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))

    x = F.col("v").cast("double")
    guess = F.least(
        F.lit(bins),
        F.greatest(F.lit(1), (F.floor((x - F.col("lo")) / ((F.col("hi") - F.col("lo")) / F.lit(float(bins)))) + 1)),
    ).cast("int")
    placed = spread.withColumn("_g", guess)
    g = F.col("_g")
    fixed = (
        F.when((g > 1) & (x < edge(g)), g - 1)
        .when((g < bins) & (x >= edge(g + 1)), g + 1)
        .otherwise(g)
    )
    counts = placed.groupBy(fixed.alias("bin")).agg(F.sum("c").cast("bigint").alias("n"))

    q = F.percentile(F.col("v"), _pct((0.25, 0.75)), F.col("c"))
    limits = freq.agg(F.min("v").cast("double").alias("_lo0"), F.max("v").cast("double").alias("_hi0"), q.alias("_q"))
    same = F.col("_lo0") == F.col("_hi0")
    iqr = F.col("_q")[1] - F.col("_q")[0]
    frame = limits.where(F.col("_lo0").isNotNull()).select(
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"),
        (F.col("_q")[0] - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("_q")[1] + F.lit(k) * iqr).alias("upper_fence"),
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
    )
    framed = frame.select(
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("bin_low"),
        (F.col("lo") + F.col("bin").cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias(
            "bin_high"
        ),
        "lower_fence",
        "upper_fence",
    )
    return framed.join(counts, "bin", "left").select(
        "bin",
        "bin_low",
        "bin_high",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "lower_fence",
        "upper_fence",
    )


def exact_moments(freq: DataFrame) -> list[Column]:
    """n, mean and sample standard deviation from exact integer sums over (v, c)."""
    v = F.col("v").cast("decimal(38,0)")
    c = F.col("c").cast("decimal(38,0)")
    n = F.sum("c")
    s1 = F.sum(v * c)
    s2 = F.sum(v * v * c)
    mean = s1.cast("double") / n.cast("double")
    var_num = (n.cast("decimal(38,0)") * s2 - s1 * s1).cast("double")
    std = F.when(n >= 2, F.sqrt(var_num / (n * (n - 1)).cast("double")))
    return [n.alias("n"), mean.alias("mean"), std.alias("std")]


def approx_quantiles(
    df: DataFrame, column: str, groups: Sequence[str] = (), ps: Sequence[float] = QUARTILES, accuracy: int = 1000
) -> DataFrame:
    """Exact count and approximate quantiles (values that occur) per group.

    ``percentile_approx`` keeps a mergeable sketch per task, so the work is
    one partial aggregate per partition plus a merge per group; the rank error
    is at most ``1 / accuracy`` of the group size.
    """
    base = df.where(F.col(column).isNotNull())
    q = F.percentile_approx(F.col(column), _pct(ps), accuracy)
    return base.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
