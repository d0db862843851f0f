"""Correlations and chi-square tests over small tables of aggregated values."""

from __future__ import annotations

from math import pi, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mean_rank(by: str, value: str) -> Column:
    """The rank of ``value`` within ``by`` from 1; equal values share the mean of their ranks."""
    below = F.rank().over(Window.partitionBy(by).orderBy(value))
    return below + (F.count("*").over(Window.partitionBy(by, value)) - 1) / F.lit(2.0)


def correlations(pairs: DataFrame, by: str, x: str, y: str, into: str) -> DataFrame:
    """Per ``by`` the number of pairs ``n`` and, as ``into``, their linear correlation coefficient.

    The coefficient is null with fewer than two pairs or when a side is constant.
    """
    group = Window.partitionBy(by)
    centred = pairs.select(
        by,
        x,
        y,
        (F.col(x) - F.avg(x).over(group)).alias("_dx"),
        (F.col(y) - F.avg(y).over(group)).alias("_dy"),
    )
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    spread = F.sqrt(F.sum(F.col("_dx") * F.col("_dx"))) * F.sqrt(F.sum(F.col("_dy") * F.col("_dy")))
    coefficient = F.try_divide(F.sum(F.col("_dx") * F.col("_dy")), spread)
    return centred.groupBy(by).agg(F.count("*").alias("n"), F.when(varies, coefficient).alias(into))


# Coefficients of the rational approximation 7.1.26 of the error function in
# Abramowitz and Stegun; its error is below 1.5e-7.
ERF_SCALE = 0.3275911
ERF_TERMS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Probability of a chi-square value of at least ``statistic``, within 2e-7.

    Starts from the closed forms for one and two degrees of freedom and adds a
    term for every further two.
    """
    half, odd = statistic / 2, dof % 2 == 1
    t = 1 / (1 + ERF_SCALE * F.sqrt(half))
    series = F.lit(0.0)
    for term in reversed(ERF_TERMS):
        series = (series + term) * t
    one_or_two = F.when(odd, series * F.exp(-half)).otherwise(F.exp(-half))
    first = F.exp(-half) * F.when(odd, F.sqrt(half) * (2 / sqrt(pi))).otherwise(half)
    order = F.when(odd, 0.5).otherwise(1.0)
    start = F.struct(one_or_two.alias("tail"), first.alias("term"))
    return F.aggregate(
        F.sequence(F.lit(0), F.floor((dof - 1) / 2).cast("int")),
        start,
        lambda sums, i: F.when(i == 0, sums).otherwise(
            F.struct(
                (sums["tail"] + sums["term"]).alias("tail"), (sums["term"] * half / (order + i)).alias("term")
            )
        ),
        lambda sums: sums["tail"],
    )


def chi_square_tests(cells: DataFrame, by: str) -> DataFrame:
    """Chi-square tests of ``observed`` against ``expected`` cells, one per ``by`` and ``dof``.

    Statistic, effect size and probability are null when ``dof`` or an
    expected count is 0.
    """
    gap = F.col("observed") - F.col("expected")
    sums = cells.groupBy(by, "dof").agg(
        F.sum("observed").cast("bigint").alias("n"),
        F.min("expected").alias("_least"),
        F.sum(F.try_divide(gap * gap, F.col("expected"))).alias("_statistic"),
    )
    statistic = F.when((F.col("dof") > 0) & (F.col("_least") > 0), F.col("_statistic"))
    return sums.withColumn("statistic", statistic).select(
        by,
        "n",
        F.col("dof").cast("bigint").alias("dof"),
        "statistic",
        F.sqrt(F.try_divide("statistic", "n")).alias("effect"),
        F.when(F.col("statistic").isNotNull(), chi_square_tail(F.col("statistic"), F.col("dof"))).alias("p_value"),
    )
