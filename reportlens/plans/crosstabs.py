"""Frequency and contingency jobs over clean and dated reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportlens.functions import percent_1dp, repair_year, strip_ws
from reportlens.operators import contingency as ct
from reportlens.operators import frequencies as fq
from reportlens.plans.stages import Stages
from reportlens.schema import CLASS_A, REPORT_TYPE


def _state_cells(clean: DataFrame, other: str) -> DataFrame:
    """(state, other, n): clean rows counted by state and a second key (nulls kept as a key).

    The top-k ranking and the table itself are both derived from these
    counts, so the report table is scanned once and only partial counts are
    shuffled; a hot state costs one row per task.
    """
    return clean.where(F.col("state").isNotNull()).groupBy("state", other).agg(F.count(F.lit(1)).alias("n"))


def top_state_class_share(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """In the ten most-reported states: reports by class, the total and the class A percent.

    States are ranked on all clean rows with a state; the table counts the rows
    with a known class, so class C is part of the total.
    """
    st = stages or Stages(spark, base_dir)
    cells = _state_cells(st.clean(), "report_class")
    top = fq.top_k_from_counts(cells, "state", st.preset.top_crosstab)
    # An inner join with the (at most k rows) top table, applied after the
    # per-state aggregate, so both branches share one scan and one count stage.
    share = ct.crosstab_total_share(cells, "state", True).join(F.broadcast(top.select("state")), "state")
    order = Window.orderBy(F.col("total").desc(), F.col("state").asc())
    return share.select(F.row_number().over(order).cast("int").alias("rank"), *share.columns)


def top_state_class_percent(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Class A and class B shares within each of the ten most-reported states (class C excluded)."""
    st = stages or Stages(spark, base_dir)
    cells = _state_cells(st.clean(), "report_class")
    top = fq.top_k_from_counts(cells, "state", st.preset.top_crosstab, rank_name="state_rank")
    shares = ct.row_percent_ab(cells, "state", "n")
    return top.join(shares, "state", "left").select("state_rank", "state", "pct_class_a", "pct_class_b")


def state_class_share(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """For every state: clean reports by class with the total and the class A percent."""
    clean = (stages or Stages(spark, base_dir)).clean()
    return ct.crosstab_total_share(clean.where(F.col("state").isNotNull()), "state")


def season_class_crosstab(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Season by class counts in season order: empty cells 0, seasons absent from the data null."""
    st = stages or Stages(spark, base_dir)
    base = st.clean().where(F.col("season").isNotNull() & F.col("report_class").isNotNull())
    labels = st.domain_labels("season")
    long = ct.crosstab_long(base, "report_class", "season", labels, absent_label="null", with_ordinal=True)
    return long.select("season", "ordinal", "report_class", "n")


def top_state_season_crosstab(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """The ten most-reported states by the four seasons, null for seasons absent from the base."""
    st = stages or Stages(spark, base_dir)
    cells = _state_cells(st.clean(), "season")
    top = fq.top_k_from_counts(cells, "state", st.preset.top_crosstab)
    labels = st.domain_labels("season")
    wide = ct.crosstab_wide(cells, "state", "season", labels, weight="n", require_value=True)
    top_wide = wide.join(F.broadcast(top.select("state")), "state")
    return ct.wide_to_long(top_wide, "state", "season", labels, absent_label="null")


def state_season_crosstab(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Clean report counts for every state by the four seasons, zero-filled."""
    st = stages or Stages(spark, base_dir)
    base = st.clean().where(F.col("state").isNotNull())
    labels = st.domain_labels("season")
    return ct.crosstab_long(base, "state", "season", labels, absent_label="zero")


def state_month_crosstab(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Clean report counts for every state by the twelve calendar months, zero-filled, with the month number.

    Only the exact month labels count; other spellings are listed by
    ``off_domain_labels``.  One aggregate per state with a count per month.
    """
    st = stages or Stages(spark, base_dir)
    base = st.clean().where(F.col("state").isNotNull())
    labels = st.domain_labels("month")
    long = ct.crosstab_long(base, "state", "month", labels, absent_label="zero", with_ordinal=True)
    return long.select("state", "month", F.col("ordinal").alias("month_num"), "n")


def normalised_state_class_share(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Every state's class counts and class A percent after folding spellings that differ by case or white space.

    Spellings fold on their lower-cased, stripped text; the folded row is
    named by its most frequent spelling (the smallest on ties), with the
    number of spellings folded into it and, next to the folded figures, the
    total and class A percent the exact-label table gives that spelling.
    One scan and one partial aggregate give class counts per spelling; the
    folding is a window over that small table (one group per state, holding
    its few spellings), so skewed states cost nothing extra.
    """
    st = stages or Stages(spark, base_dir)
    spelled = (
        ct.class_counts_from_cells(_state_cells(st.clean(), "report_class"), "state", keep_empty=True)
        .withColumn("folded", F.lower(strip_ws(F.col("state"))))
    )
    fold = Window.partitionBy("folded")
    first = fold.orderBy(F.col("n_rows").desc(), F.col("state"))
    sums = {c: F.sum(c).over(fold).alias(c) for c in ("class_a", "class_b", "class_c", "total")}
    named = spelled.select(
        "state",
        F.count(F.lit(1)).over(fold).alias("n_spellings"),
        *sums.values(),
        F.col("total").alias("exact_total"),
        percent_1dp(F.col("class_a"), F.col("total")).alias("exact_pct_class_a"),
        F.row_number().over(first).alias("_rank"),
    ).where((F.col("_rank") == 1) & (F.col("total") > 0))
    return named.select(
        "state",
        "n_spellings",
        "class_a",
        "class_b",
        "class_c",
        "total",
        percent_1dp(F.col("class_a"), F.col("total")).alias("pct_class_a"),
        "exact_total",
        "exact_pct_class_a",
    )


def yearly_class_counts(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Dated reports per year and class."""
    return fq.group_counts((stages or Stages(spark, base_dir)).dated(), ["year", "report_class"])


def state_year_counts(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Dated reports per state and year."""
    return fq.group_counts((stages or Stages(spark, base_dir)).dated(), ["state", "year"])


def class_by_decade(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Dated reports per decade and class."""
    return fq.group_counts((stages or Stages(spark, base_dir)).dated(), ["decade", "report_class"])


def state_summary(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """One profile row per state: counts, year span, class A share and submission span."""
    clean = (stages or Stages(spark, base_dir)).clean().where(F.col("state").isNotNull())
    cls = F.col("report_class")
    agg = clean.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count("year").alias("n_dated"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count_if(cls == F.lit(CLASS_A)).alias("n_class_a"),
        F.count(cls).alias("_n_class"),
        F.min("submitted_ts").alias("first_submitted"),
        F.max("submitted_ts").alias("last_submitted"),
    )
    return agg.select(
        "state",
        "n_reports",
        "n_dated",
        "min_year",
        "max_year",
        "n_class_a",
        percent_1dp(F.col("n_class_a"), F.col("_n_class")).alias("pct_class_a"),
        "first_submitted",
        "last_submitted",
    )


def category_counts(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Frequencies of report type and class on raw rows; class, season, month and state on clean rows.

    One scan of the raw table: every row yields a (stage, column, value) pair
    per counted column, clean-stage pairs only for clean rows, and one
    partial aggregate counts them all.
    """
    st = stages or Stages(spark, base_dir)
    if st.materialised:
        return _category_counts_by_stage(st)
    p = st.preset
    year = repair_year(F.col("year"), p.min_valid_year, p.max_valid_year)
    is_clean = (F.col("report_type") == F.lit(REPORT_TYPE)) & ~F.coalesce(year >= F.lit(p.year_cutoff), F.lit(False))

    def pair(stage: str, column: str, value) -> Column:
        return F.struct(F.lit(stage).alias("stage"), F.lit(column).alias("column_name"), value.alias("value"))

    pairs = [pair("raw", c, F.col(c)) for c in ("report_type", "report_class")]
    pairs += [pair("clean", c, F.when(is_clean, F.col(c))) for c in ("report_class", "season", "month", "state")]
    return (
        st.raw()
        .select(F.inline(F.array(*pairs)))
        .where(F.col("value").isNotNull())
        .groupBy("stage", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _category_counts_by_stage(st: Stages) -> DataFrame:
    """``category_counts`` when the typed stage is already a written table: count each stage separately."""
    parts = [("raw", st.raw(), c) for c in ("report_type", "report_class")] + [
        ("clean", st.clean(), c) for c in ("report_class", "season", "month", "state")
    ]
    out = None
    for stage, df, column in parts:
        counts = fq.value_counts(df, column).select(
            F.lit(stage).alias("stage"), F.lit(column).alias("column_name"), F.col(column).alias("value"), "n"
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def season_counts(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Clean report counts for the four seasons in calendar order; absent seasons null."""
    st = stages or Stages(spark, base_dir)
    domain = st.label_orders().where(F.col("domain") == F.lit("season"))
    return fq.counts_on_domain(st.clean(), "season", domain)


def month_counts(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Clean report counts for the twelve months in calendar order; absent months null."""
    st = stages or Stages(spark, base_dir)
    domain = st.label_orders().where(F.col("domain") == F.lit("month"))
    return fq.counts_on_domain(st.clean(), "month", domain)


def top_month(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """The month value with the most clean reports."""
    return fq.top_value((stages or Stages(spark, base_dir)).clean(), "month")


def top_states(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """The fifteen states with the most clean reports, ranked."""
    st = stages or Stages(spark, base_dir)
    return fq.top_k(st.clean(), "state", st.preset.top_listing)


def yearly_counts(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Reports per year over dated reports; only years that occur."""
    return fq.group_counts((stages or Stages(spark, base_dir)).dated(), ["year"])


def year_month_counts(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Clean reports per year and calendar month (exact month labels only), with the month number."""
    st = stages or Stages(spark, base_dir)
    months = st.label_orders().where(F.col("domain") == F.lit("month")).select(
        F.col("label").alias("month"), F.col("ordinal").alias("month_num")
    )
    counts = fq.group_counts(st.clean(), ["year", "month"])
    return counts.join(months, "month").select("year", "month", "month_num", "n")


def decade_counts(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Reports per decade over dated reports."""
    return fq.group_counts((stages or Stages(spark, base_dir)).dated(), ["decade"])


def label_counts(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Counts of the labels Summer, Fall (season) and October (month) in clean reports."""
    st = stages or Stages(spark, base_dir)
    return fq.label_counts(st.clean(), st.preset.named_labels)


def class_share(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Each report class as a percent of clean reports with a known class."""
    return fq.share_of_known((stages or Stages(spark, base_dir)).clean(), "report_class", percent_1dp)


def top_state_reports(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Clean report rows from the ten most-reported states, all columns unchanged."""
    st = stages or Stages(spark, base_dir)
    return fq.restrict_to_top(st.clean(), "state", st.preset.top_crosstab).select(*st.clean().columns)


def off_domain_labels(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Season and month values of clean rows outside the ordered label lists, with counts."""
    st = stages or Stages(spark, base_dir)
    clean = st.clean()
    out = None
    for column in ("season", "month"):
        labels = st.label_orders().where(F.col("domain") == F.lit(column))
        part = fq.off_domain_values(clean, column, labels).select(
            F.lit(column).alias("column_name"), F.col(column).alias("value"), "n_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out

