"""When and where reporting changed: waves per state, breaks in yearly counts, spread over places.

Reports are first counted per month, year or day; everything after that works on
tables bounded by the calendar.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportlens.operators import spread
from reportlens.plans.stages import Stages
from reportlens.session import run_dir, write_table

FIRST_YEAR, LAST_YEAR = 1950, 2019
#: Where the yearly timeline is split into three eras.
ERA_STARTS = (1950, 1995, 2010)
SPAN_MONTHS = 12
COUNTED = {
    "n_reports": ["report_id"],
    "n_counties": ["state", "county"],
    "n_towns": ["state", "nearest_town"],
}


def _month_number(day: Column) -> Column:
    return (F.year(day) * 12 + F.month(day) - 1).cast("bigint")


def _month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def report_waves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's strongest wave: the consecutive months that most exceed twice its usual number of reports.

    With the excess summed up from the first month on, a wave's total is the sum
    at its end less that before its start.  So a running minimum of the earlier
    sums gives the best start for each end.  Sums are whole numbers, as all are
    multiplied by the number of months; a wave begins and ends in months with reports.
    """
    counts = write_table(
        Stages(spark, base_dir)
        .current_clean()
        .where("state is not null and submitted_ts is not null")
        .groupBy("state", _month_number(F.col("submitted_ts")).alias("month"))
        .agg(F.count("*").alias("n")),
        f"{run_dir(spark, 'report_waves')}/months",
    )
    begin, months = (
        counts.agg(value).scalar() for value in (F.min("month"), F.max("month") - F.min("month") + 1)
    )
    state = Window.partitionBy("state")
    upto = state.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    usual = lambda passed: 2 * F.col("total") * passed
    summed = (
        counts.withColumn("begin", begin)
        .withColumn("months", months)
        .withColumn("total", F.sum("n").over(state))
        .withColumn("reports", F.sum("n").over(upto))
        .withColumn("before", F.col("reports") - F.col("n"))
        .withColumn("low", F.col("before") * F.col("months") - usual(F.col("month") - F.col("begin")))
        .withColumn("high", F.col("reports") * F.col("months") - usual(F.col("month") - F.col("begin") + 1))
        .withColumn("start", F.min(F.struct("low", "month", "before")).over(upto))
    )
    wave = F.struct(
        (F.col("high") - F.col("start.low")).alias("excess"),
        (-F.col("start.month")).alias("first"),
        (-F.col("month")).alias("last"),
        (F.col("reports") - F.col("start.before")).alias("n"),
        "months",
    )
    return (
        summed.groupBy("state")
        .agg(F.max(wave).alias("wave"))
        .select(
            "state",
            _month_start(-F.col("wave.first")).alias("first_month"),
            _month_start(-F.col("wave.last")).alias("last_month"),
            F.col("wave.n").alias("n_reports"),
            (F.col("wave.excess") / F.col("wave.months")).alias("excess"),
        )
    )


def best_starts(counts: list[int], eras: int) -> tuple[int, ...]:
    """Where each of ``eras`` stretches of ``counts`` begins so that counts differ least from their stretch's mean.

    ``best[j]`` is the least squared error of the first j counts with the eras so
    far, and the starts that give it; the earliest starts win ties.
    """
    best = {0: (Fraction(0), ())}
    for _ in range(eras):
        best = {
            j: min(
                (error + squared_error(counts[i:j]), (*starts, i)) for i, (error, starts) in best.items() if i < j
            )
            for j in range(min(best) + 1, len(counts) + 1)
        }
    return best[len(counts)][1]


def squared_error(counts: list[int]) -> Fraction:
    """The exact sum of squared differences from the mean."""
    return sum(n * n for n in counts) - Fraction(sum(counts) ** 2, len(counts))


def _eras(counts: list[int]) -> list[tuple]:
    """The rows of both partitions from the counts of all years."""
    rows = []
    for name, starts in (
        ("project", tuple(year - FIRST_YEAR for year in ERA_STARTS)),
        ("best", best_starts(counts, len(ERA_STARTS))),
    ):
        spans = list(zip(starts, [*starts[1:], len(counts)]))
        error = float(sum(squared_error(counts[a:b]) for a, b in spans))
        for era, (a, b) in enumerate(spans, 1):
            n = sum(counts[a:b])
            rows.append((name, era, FIRST_YEAR + a, FIRST_YEAR + b - 1, n, n / (b - a), error))
    return rows


def era_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three eras that fit the yearly counts best, next to those that begin in 1995 and 2010.

    One row per partition and era.  Spark reduces the reports to one count per
    year; the eras are then found among these 70 numbers by dynamic programming.
    """
    counts = Stages(spark, base_dir).current_clean().groupBy("year").agg(F.count("*").alias("n"))
    years = spark.range(FIRST_YEAR, LAST_YEAR + 1).withColumnRenamed("id", "year")
    every = years.join(counts, "year", "left").select("year", F.coalesce("n", F.lit(0)).alias("n"))
    return spark.createDataFrame(
        _eras([r["n"] for r in every.orderBy("year").collect()]),
        "partition string, era int, first_year bigint, last_year bigint, "
        "n_reports bigint, mean_per_year double, squared_error double",
    )


def place_spread(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Distinct reports, counties and towns over the twelve months up to each month of submission.

    Counts come from one stored summary per day (see ``operators.spread``) and
    may be off by a few percent.
    """
    day = F.to_date("submitted_ts")
    days = write_table(
        spread.daily_summaries(Stages(spark, base_dir).clean(), day, COUNTED),
        f"{output or run_dir(spark, 'place_spread')}/days",
    )
    months = spread.merge_summaries(days.withColumn("month", _month_number(F.col("day"))), "month")
    bounds = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    every = bounds.select(F.explode(F.sequence(_month_number(F.col("first")), _month_number(F.col("last")))).alias("month"))
    ends = F.sequence(F.col("month"), F.col("month") + SPAN_MONTHS - 1)
    spans = spread.merge_summaries(months.select(*COUNTED, F.explode(ends).alias("month")), "month")
    return every.join(spans, "month", "left").select(
        _month_start(F.col("month")).alias("month"),
        *(F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).alias(name) for name in COUNTED),
    )
