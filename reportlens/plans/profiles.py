"""Profiling and data-quality audit jobs over one report load.

Audits that describe several stages are computed in one pass over the raw
table: stage membership (report row, kept by the cutoff) becomes a predicate
inside conditional aggregates instead of a separate filtered scan per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.functions import candidate_year, is_plain_number, parse_submitted_date, repair_year, strip_ws
from reportlens.operators import profiling as pf
from reportlens.plans.stages import Stages
from reportlens.schema import MEDIA_TYPE, RAW_COLUMNS, REPORT_TYPE, SPARSE_COLUMNS, TYPED_COLUMNS

FOUR_DIGITS = r"[0-9]{4}"


class _Audit:
    """Row-level predicates and repaired values on the raw table, for conditional aggregates."""

    def __init__(self, st: Stages):
        p = st.preset
        self.is_report = F.coalesce(F.col("report_type") == F.lit(REPORT_TYPE), F.lit(False))
        self.is_media = F.coalesce(F.col("report_type") == F.lit(MEDIA_TYPE), F.lit(False))
        self.year = repair_year(F.col("year"), p.min_valid_year, p.max_valid_year)
        self.candidate = candidate_year(F.col("year"))
        self.ts = parse_submitted_date(F.col("submitted_date"))
        self.late = F.coalesce(self.year >= F.lit(p.year_cutoff), F.lit(False))
        self.is_clean = self.is_report & ~self.late
        self.non_numeric = F.col("year").isNotNull() & ~F.coalesce(is_plain_number(F.col("year")), F.lit(False))
        self.min_year, self.max_year = p.min_valid_year, p.max_valid_year


def stage_shapes(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Row and column counts of the raw, typed and clean stages."""
    st = stages or Stages(spark, base_dir)
    a = _Audit(st)
    counts = st.raw().agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(a.is_report).alias("typed"), F.count_if(a.is_clean).alias("clean")
    )
    shapes = [("raw", len(RAW_COLUMNS)), ("typed", len(TYPED_COLUMNS)), ("clean", len(TYPED_COLUMNS))]
    cells = F.array(
        *[
            F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("n_rows"), F.lit(k).cast("bigint").alias("n_columns"))
            for s, k in shapes
        ]
    )
    return counts.select(F.inline(cells))


def schema_profile(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Every raw column's position, Spark SQL type and non-null count."""
    return pf.schema_profile((stages or Stages(spark, base_dir)).raw())


def null_profile(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Columns of the raw table with gaps: null count and percent, worst first."""
    return pf.null_profile((stages or Stages(spark, base_dir)).raw())


def sparse_columns(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Raw columns more than 90% null: the candidates for dropping."""
    st = stages or Stages(spark, base_dir)
    return pf.sparse_columns(st.raw(), st.preset.sparse_threshold)


def null_rate_selected(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Null counts and rates of the sparse article columns (raw) and of month, year, town and road (typed).

    Both stages come from one scan: typed rows are the report rows, and the
    typed year is the repaired one.
    """
    st = stages or Stages(spark, base_dir)
    a = _Audit(st)
    raw = st.raw().withColumn("year_repaired", a.year)
    typed_cols = [("month", "month"), ("year", "year_repaired"), ("nearest_town", "nearest_town"), ("nearest_road", "nearest_road")]
    aggs = [F.count(F.lit(1)).alias("_raw_rows"), F.count_if(a.is_report).alias("_typed_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"raw:{c}") for c in SPARSE_COLUMNS]
    aggs += [F.count_if(a.is_report & F.col(src).isNull()).alias(f"typed:{name}") for name, src in typed_cols]
    wide = raw.agg(*aggs)
    cells = [("raw", c, "_raw_rows") for c in SPARSE_COLUMNS] + [("typed", name, "_typed_rows") for name, _ in typed_cols]
    arr = F.array(
        *[
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(name).alias("column_name"),
                F.col(f"`{stage}:{name}`").cast("bigint").alias("n_null"),
                F.when(
                    F.col(rows) > 0, F.col(f"`{stage}:{name}`").cast("double") / F.col(rows).cast("double")
                ).alias("null_rate"),
            )
            for stage, name, rows in cells
        ]
    )
    return wide.select(F.inline(arr))


def non_numeric_years(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Report rows whose year text is present but not a plain number; how many hold four digits; how many are recovered."""
    st = stages or Stages(spark, base_dir)
    a = _Audit(st)
    digits = F.col("year").rlike(FOUR_DIGITS)
    return st.reports().agg(
        F.count_if(a.non_numeric).alias("n_non_numeric"),
        F.count_if(a.non_numeric & digits).alias("n_with_digits"),
        F.count_if(a.non_numeric & digits & a.year.isNotNull()).alias("n_recovered"),
    )


def non_numeric_year_examples(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """The first ten distinct non-numeric year texts of report rows, by smallest report number."""
    st = stages or Stages(spark, base_dir)
    a = _Audit(st)
    texts = st.reports().where(a.non_numeric).select(F.col("year").alias("year_text"), "report_id")
    first = pf.first_distinct(texts, "year_text", "report_id", 10)
    return first.select("rank", "year_text", F.col("_first").alias("first_report_id"))


def year_range_violations(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Report years, after text recovery, below 1800 or above 2025 (before they are nulled)."""
    st = stages or Stages(spark, base_dir)
    a = _Audit(st)
    counts = st.reports().agg(
        F.count_if(a.candidate < F.lit(a.min_year)).alias("n_below"),
        F.count_if(a.candidate > F.lit(a.max_year)).alias("n_above"),
    )
    return counts.withColumn("n_out_of_range", F.col("n_below") + F.col("n_above"))


def year_range(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Minimum, maximum and null count of the repaired year over typed reports."""
    typed = (stages or Stages(spark, base_dir)).typed()
    return typed.agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year"), F.count_if(F.col("year").isNull()).alias("n_null_year")
    )


def date_parse_rate(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Share of typed reports whose submission date was parsed (all typed rows in the denominator)."""
    typed = (stages or Stages(spark, base_dir)).typed()
    agg = typed.agg(F.count(F.lit(1)).alias("n_rows"), F.count("submitted_ts").alias("n_parsed"))
    pct = F.when(F.col("n_rows") > 0, F.col("n_parsed").cast("double") / F.col("n_rows").cast("double") * F.lit(100.0))
    return agg.select("n_rows", "n_parsed", pct.alias("pct_parsed"))


def filter_impact(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Rows removed by each cleaning rule: media articles, other types and the year cutoff."""
    st = stages or Stages(spark, base_dir)
    a = _Audit(st)
    return st.raw().agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(a.is_media).alias("media_rows"),
        F.count_if(~a.is_media & ~a.is_report).alias("other_type_rows"),
        F.count_if(a.is_report).alias("typed_rows"),
        F.count_if(a.is_report & a.late).alias("cutoff_removed"),
        F.count_if(a.is_clean).alias("clean_rows"),
    )


def year_text_repairs(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Every distinct year text of report rows with its count, recovered value and repaired year."""
    st = stages or Stages(spark, base_dir)
    a = _Audit(st)
    texts = st.reports().where(F.col("year").isNotNull())
    counts = texts.groupBy(F.col("year").alias("year_text")).agg(F.count(F.lit(1)).alias("n_rows"))
    text = F.col("year_text")
    return counts.select(
        "year_text",
        "n_rows",
        candidate_year(text).alias("candidate"),
        repair_year(text, a.min_year, a.max_year).alias("repaired_year"),
    )


def date_parse_failures(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Distinct submission-date texts of typed reports that did not parse, with counts."""
    typed = (stages or Stages(spark, base_dir)).typed()
    failed = typed.where(F.col("submitted_date").isNotNull() & F.col("submitted_ts").isNull())
    return failed.groupBy("submitted_date").agg(F.count(F.lit(1)).alias("n_rows"))


def head_rows(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """First five raw rows in report order (report number, then arrival)."""
    raw = (stages or Stages(spark, base_dir)).raw()
    return pf.end_rows(raw, ["report_id", "ingested_at"], 5)


def tail_rows(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Last five raw rows in report order, ranked in that same ascending order."""
    raw = (stages or Stages(spark, base_dir)).raw()
    return pf.end_rows(raw, ["report_id", "ingested_at"], 5, last=True)


def audit_report(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """One data-quality audit of a load as (metric, value) rows, from a single scan of the raw table."""
    st = stages or Stages(spark, base_dir)
    a = _Audit(st)
    r = a.is_report
    year_typed = F.when(r, a.year)
    typed_rows = F.count_if(r)
    wide = st.raw().agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.lit(len(RAW_COLUMNS)).alias("raw_columns"),
        F.count_if(a.is_media).alias("media_rows"),
        typed_rows.alias("typed_rows"),
        F.lit(len(TYPED_COLUMNS)).alias("typed_columns"),
        F.count_if(r & a.non_numeric).alias("non_numeric_years"),
        F.count_if(r & ((a.candidate < F.lit(a.min_year)) | (a.candidate > F.lit(a.max_year)))).alias(
            "year_range_violations"
        ),
        F.count_if(r & a.year.isNull()).alias("year_null"),
        F.min(year_typed).alias("year_min"),
        F.max(year_typed).alias("year_max"),
        F.count_if(r & a.ts.isNotNull()).alias("dates_parsed"),
        F.count_if(r & a.late).alias("cutoff_removed"),
        F.count_if(a.is_clean).alias("clean_rows"),
    )
    wide = wide.withColumn(
        "date_parse_pct",
        F.when(F.col("typed_rows") > 0, F.col("dates_parsed").cast("double") / F.col("typed_rows").cast("double") * 100.0),
    )
    names = [
        "raw_rows",
        "raw_columns",
        "media_rows",
        "typed_rows",
        "typed_columns",
        "non_numeric_years",
        "year_range_violations",
        "year_null",
        "year_min",
        "year_max",
        "dates_parsed",
        "date_parse_pct",
        "cutoff_removed",
        "clean_rows",
    ]
    return pf.metrics_rows(wide, names)



def label_variants(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Spellings of state, season and month in clean reports that differ only by case or white space.

    Crosstabs compare labels exactly, so ``Ohio`` and ``Ohio `` are counted
    apart; this lists every spelling of a label that has more than one, with
    its row count, so the loss can be judged.  One scan: each row yields its
    (column, value) pairs, counted in one partial aggregate; the variant test
    is a window over the small spelling counts per normalised label.
    """
    from pyspark.sql import Window

    clean = (stages or Stages(spark, base_dir)).clean()
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("state", "season", "month")])
    counts = (
        clean.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    norm = F.lower(strip_ws(F.col("value")))
    spelled = counts.select("column_name", norm.alias("normalised"), "value", "n_rows")
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column_name", "normalised"))
    return spelled.withColumn("_k", spellings).where(F.col("_k") > 1).drop("_k")


def late_arrivals(spark: SparkSession, base_dir: str, stages: Stages | None = None) -> DataFrame:
    """Per year of arrival: typed report rows, those with a parsed submission date, and those arriving 365 days or more after it.

    Sizes the late data an incremental load must accept without a watermark.
    """
    typed = (stages or Stages(spark, base_dir)).typed()
    delay = F.datediff(F.to_date("ingested_at"), F.to_date("submitted_ts"))
    return typed.groupBy(F.year("ingested_at").alias("ingest_year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("submitted_ts").alias("n_dated"),
        F.count_if(delay >= F.lit(365)).alias("n_late"),
        F.max(delay).alias("max_delay_days"),
    )
