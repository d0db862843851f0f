"""Statistical studies of current reports: tests, correlations, reporting delay and telling words.

Each job reduces the newest version of every report to a table bounded by the
states or the calendar, and computes its statistics on that.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportlens.functions import parse_submitted_date
from reportlens.operators import statistics as stats
from reportlens.operators import versions as vs
from reportlens.operators.cleaning import type_reports
from reportlens.operators.regression import log_odds
from reportlens.plans.stages import Stages
from reportlens.schema import CLASS_A, CLASS_B, MEDIA_TYPE, REPORT_TYPE
from reportlens.session import run_dir, write_table

SEASONS = ("Spring", "Summer", "Fall", "Winter")
# The years compared before and since the spread of the internet.
ERAS = ((1950, 1994), (1995, 2019))
FIRST_COMPLETE_YEAR, LAST_COMPLETE_YEAR = 1995, 2025
MAX_LAG = 12


def hypothesis_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square tests of the three hypotheses: internet era, bear states and seasons."""
    st = Stages(spark, base_dir)
    year, cls = F.col("year"), F.col("report_class")
    per_state = write_table(
        st.current_clean()
        .groupBy("state")
        .agg(
            *(F.count_if(year.between(first, last)).alias(f"era_{first}") for first, last in ERAS),
            *(F.count_if(F.col("season") == season).alias(season) for season in SEASONS),
            F.count_if(cls == CLASS_A).alias("a"),
            F.count_if(cls == CLASS_B).alias("b"),
        ),
        f"{run_dir(spark, 'hypothesis_tests')}/states",
    )

    def against_shares(name: str, shares: dict[str, int]) -> DataFrame:
        whole = sum(shares.values())
        sums = per_state.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in shares))
        n = sum((F.col(c) for c in shares), F.lit(0))
        cells = [
            F.struct(F.col(c).alias("observed"), (n * share / whole).alias("expected")) for c, share in shares.items()
        ]
        return sums.select(
            F.lit(name).alias("hypothesis"), F.lit(len(shares) - 1).alias("dof"), F.inline(F.array(*cells))
        )

    every = Window.partitionBy(F.lit(0))
    cohorts = (
        st.state_cohorts()
        .distinct()
        .join(per_state, "state", "left")
        .groupBy("cohort")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("a", "b")))
        .withColumn("dof", (F.count("*").over(every) - 1).cast("int"))
        .withColumn("all_a", F.sum("a").over(every))
        .withColumn("all_b", F.sum("b").over(every))
    )
    both, whole = F.col("a") + F.col("b"), F.col("all_a") + F.col("all_b")
    expected = lambda total: F.coalesce(F.try_divide(both * F.col(total), whole), F.lit(0.0)).alias("expected")
    independent = cohorts.select(
        F.lit("bear_cohorts").alias("hypothesis"),
        "dof",
        F.inline(
            F.array(
                F.struct(F.col("a").alias("observed"), expected("all_a")),
                F.struct(F.col("b").alias("observed"), expected("all_b")),
            )
        ),
    )
    eras = against_shares("internet_era", {f"era_{first}": last - first + 1 for first, last in ERAS})
    seasons = against_shares("seasons", dict.fromkeys(SEASONS, 1))
    return stats.chi_square_tests(eras.unionByName(independent).unionByName(seasons), "hypothesis")


def bear_report_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How reports, their density and the class A share go with bear numbers across states."""
    st = Stages(spark, base_dir)
    cls = F.col("report_class")
    counts = (
        st.current_clean()
        .groupBy("state")
        .agg(
            F.count("*").alias("n"), F.count_if(cls == CLASS_A).alias("a"), F.count_if(cls == CLASS_B).alias("b")
        )
    )
    states = (
        st.tables.state_bears()
        .where("bear_population IS NOT NULL AND area_km2 > 0")
        .join(counts, "state", "left")
        .fillna(0, ["n", "a", "b"])
    )
    pair = lambda name, x, y: F.struct(
        F.lit(name).alias("measure"), x.cast("double").alias("x"), y.cast("double").alias("y")
    )
    n, bears, area = F.col("n"), F.col("bear_population"), F.col("area_km2")
    pairs = states.select(
        F.inline(
            F.array(
                pair("reports", n, bears),
                pair("report_density", n / area, bears / area),
                pair("class_a_share", F.try_divide(F.col("a"), F.col("a") + F.col("b")), bears),
            )
        )
    ).where("x IS NOT NULL")
    ranked = pairs.select(
        "measure", stats.mean_rank("measure", "x").alias("x"), stats.mean_rank("measure", "y").alias("y")
    )
    measures = spark.createDataFrame([("reports",), ("report_density",), ("class_a_share",)], "measure string")
    return (
        measures.join(stats.correlations(pairs, "measure", "x", "y", "pearson"), "measure", "left")
        .join(stats.correlations(ranked, "measure", "x", "y", "spearman").drop("n"), "measure", "left")
        .select("measure", F.coalesce("n", F.lit(0)).alias("n_states"), "pearson", "spearman")
    )


def media_report_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of monthly media articles with the reports submitted zero to twelve months later."""
    submitted = parse_submitted_date(F.col("submitted_date"))
    kind = F.col("report_type")
    monthly = write_table(
        vs.latest_versions(Stages(spark, base_dir).raw())
        .where(kind.isin(REPORT_TYPE, MEDIA_TYPE))
        .select("report_type", submitted.alias("at"))
        .where("at IS NOT NULL")
        .groupBy((F.year("at") * 12 + F.month("at")).alias("month"))
        .agg(F.count_if(kind == MEDIA_TYPE).alias("articles"), F.count_if(kind == REPORT_TYPE).alias("reports")),
        f"{run_dir(spark, 'media_report_lags')}/months",
    )
    months = (
        monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
        .select(F.explode(F.sequence("first", "last")).alias("month"))
        .join(monthly, "month", "left")
        .fillna(0)
    )
    lags = F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG)))
    later = months.select(F.col("month").alias("later"), "reports")
    pairs = (
        months.select("month", "articles", lags.alias("lag"))
        .withColumn("later", F.col("month") + F.col("lag"))
        .join(later, "later")
    )
    return (
        spark.range(MAX_LAG + 1)
        .select(F.col("id").cast("int").alias("lag"))
        .join(stats.correlations(pairs, "lag", "articles", "reports", "pearson"), "lag", "left")
        .select("lag", F.coalesce("n", F.lit(0)).alias("n_months"), "pearson")
    )


def year_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many reports of each sighting year are still to come, judged by how late earlier years' were submitted.

    From one delay to the next, the reports of all years old enough to show
    both grow by a factor; a year's total is expected to grow by the factors
    still ahead of it.
    """
    typed = type_reports(vs.latest_versions(Stages(spark, base_dir).raw()))
    counts = write_table(
        typed.select(F.col("year").cast("int").alias("year"), F.year("submitted_ts").alias("submitted"))
        .where(F.col("year") >= FIRST_COMPLETE_YEAR)
        .where((F.col("year") <= F.col("submitted")) & (F.col("submitted") <= LAST_COMPLETE_YEAR))
        .groupBy("year", "submitted")
        .agg(F.count("*").alias("n")),
        f"{run_dir(spark, 'year_completeness')}/counts",
    )
    counts = counts.withColumn("latest", counts.agg(F.max("submitted")).scalar())
    delay = F.col("submitted") - F.col("year")
    seen = F.sequence(F.greatest(delay - 1, F.lit(0)), F.col("latest") - 1 - F.col("year"))
    factors = (
        counts.where("year < latest")
        .select("n", delay.alias("late"), F.explode(seen).alias("delay"))
        .groupBy("delay")
        .agg(F.sum("n").alias("next"), F.sum(F.when(F.col("late") <= F.col("delay"), F.col("n"))).alias("so_far"))
        .select("delay", F.coalesce(F.try_divide("next", "so_far"), F.lit(1.0)).alias("factor"))
    )
    years = counts.groupBy("year", "latest").agg(F.sum("n").alias("n_reported"))
    ahead = F.sequence(F.col("latest") - F.col("year"), F.col("latest") - FIRST_COMPLETE_YEAR - 1)
    growth = (
        years.where(F.col("year") > FIRST_COMPLETE_YEAR)
        .select("year", F.explode(ahead).alias("delay"))
        .join(factors, "delay")
        .groupBy("year")
        .agg(F.product("factor").alias("growth"))
    )
    expected = F.col("n_reported") * F.coalesce("growth", F.lit(1.0))
    return years.join(growth, "year", "left").select(
        F.col("year").cast("bigint").alias("year"),
        "n_reported",
        expected.alias("expected_total"),
        (F.col("n_reported") / expected * 100).alias("pct_complete"),
    )


def class_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word of the narratives, in how many class A and class B reports it occurs, and its odds ratio.

    A word is a run of letters in lower case.  Each report also counts once
    for the empty word, whose counts are the numbers of reports.
    """
    cls = F.col("report_class")
    reports = Stages(spark, base_dir).current_clean().where(cls.isin(CLASS_A, CLASS_B) & F.col("observed").isNotNull())
    found = F.transform(F.split("observed", r"\P{L}+"), F.lower)
    counts = write_table(
        reports.select(cls, F.explode(F.array_distinct(F.array_append(found, F.lit("")))).alias("word"))
        .groupBy("word")
        .agg(F.count_if(cls == CLASS_A).alias("n_class_a"), F.count_if(cls == CLASS_B).alias("n_class_b")),
        f"{run_dir(spark, 'class_terms')}/words",
    )
    totals = counts.where("word = ''").first()
    all_a, all_b = (totals["n_class_a"], totals["n_class_b"]) if totals else (0, 0)
    odds = lambda n, total: (F.col(n) + 0.5) / (F.lit(total) - F.col(n) + 0.5)
    return counts.where("word != ''").withColumn(
        "odds_ratio", odds("n_class_a", all_a) / odds("n_class_b", all_b)
    )


def class_a_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """How state, season and year each change the odds that a report is of class A, the others held equal.

    One row per coefficient of a logistic regression: the intercept, every
    state and season as written, and the year in decades from 2000.
    """
    feature = lambda term, level, x: F.struct(F.lit(term).alias("term"), level.alias("level"), x.alias("x"))
    none, one = F.lit(""), F.lit(1.0)
    cells = write_table(
        Stages(spark, base_dir)
        .current_clean()
        .where(F.col("report_class").isin(CLASS_A, CLASS_B))
        .where("state is not null and season is not null and year is not null")
        .groupBy("state", "season", "year")
        .agg(F.count_if(F.col("report_class") == CLASS_A).alias("hits"), F.count("*").alias("n"))
        .select(
            "hits",
            "n",
            F.array(
                feature("intercept", none, one),
                feature("state", F.col("state"), one),
                feature("season", F.col("season"), one),
                feature("year", none, (F.col("year") - 2000) / 10),
            ).alias("features"),
        ),
        f"{run_dir(spark, 'class_a_odds')}/cells",
    )
    found = log_odds(cells, always=[("intercept", ""), ("year", "")])
    return spark.createDataFrame(
        [(term, level, n, exp(weight), error) for term, level, n, weight, error in found],
        "term string, level string, n_reports bigint, odds_ratio double, std_error double",
    )
