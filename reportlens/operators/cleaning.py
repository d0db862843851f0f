"""Cleaning operators: the stages raw -> reports -> typed -> clean -> dated.

Every operator is a narrow transformation (filter or projection) and so runs
inside one scan stage with no shuffle; ``typed`` and ``clean`` are one lazy
scan, filter and projection over the raw table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlens.functions import decade, parse_submitted_date, repair_year
from reportlens.schema import DROPPED_COLUMNS, MEDIA_TYPE, PRESET, REPORT_TYPE, TYPED_COLUMNS


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; nulls and other values go."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=list(columns))


def filter_cutoff_keep_null(df: DataFrame, column: str, cutoff: int) -> DataFrame:
    """Rows whose ``column`` is below ``cutoff``, keeping rows where it is unknown.

    Written so the column appears once: when the column is a derived
    expression (the repaired year), the optimizer inlines it into the filter,
    and a single reference keeps that to one evaluation per row.
    """
    return df.where(~F.coalesce(F.col(column) >= F.lit(cutoff), F.lit(False)))


def filter_range(df: DataFrame, column: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows with ``lo <= column < hi``; either bound may be omitted."""
    c = F.col(column)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c < F.lit(hi))
    return df.where(cond)


def filter_in_lists(df: DataFrame, conditions: dict[str, Iterable[str]]) -> DataFrame:
    """Rows whose columns each take one of the listed values."""
    cond = F.lit(True)
    for column, values in conditions.items():
        cond = cond & F.col(column).isin(list(values))
    return df.where(cond)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.drop(*columns)


def only_reports(raw: DataFrame) -> DataFrame:
    """The ``reports`` stage: rows of type exactly ``Report``."""
    return filter_equals(raw, "report_type", REPORT_TYPE)


def typed_projection(df: DataFrame, lo: int = PRESET.min_valid_year, hi: int = PRESET.max_valid_year) -> DataFrame:
    """Drop the unused columns, repair ``year`` and parse ``submitted_date`` into ``submitted_ts``."""
    exprs: list[Column] = []
    for name in TYPED_COLUMNS:
        if name == "year":
            exprs.append(repair_year(F.col("year"), lo, hi).alias("year"))
        elif name == "submitted_ts":
            exprs.append(parse_submitted_date(F.col("submitted_date")).alias("submitted_ts"))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def type_reports(raw: DataFrame) -> DataFrame:
    """The ``typed`` stage: report rows with the year repaired and the date parsed."""
    return typed_projection(only_reports(raw))


def clean_reports(raw: DataFrame, cutoff: int = PRESET.year_cutoff) -> DataFrame:
    """The ``clean`` stage: typed rows whose year is unknown or below the cutoff."""
    return filter_cutoff_keep_null(type_reports(raw), "year", cutoff)


def dated_reports(clean: DataFrame) -> DataFrame:
    """The ``dated`` stage: clean rows with a known year, tagged with their decade."""
    return filter_not_null(clean, ["year"]).withColumn("decade", decade(F.col("year")))


def is_media(c: Column) -> Column:
    return c == F.lit(MEDIA_TYPE)


# Reason codes of the quarantine check, in ascending order.
QUARANTINE_REASONS: tuple[str, ...] = ("bad_date", "bad_year", "late_year", "not_report")


def quarantine_reasons(raw: DataFrame, cutoff: int = PRESET.year_cutoff) -> DataFrame:
    """Rows that fail a cleaning check, with the list of reasons.

    Media articles are out of scope.  Reasons: ``not_report`` (type null or
    not exactly Report), ``bad_year`` (year text present but not repairable),
    ``late_year`` (repaired year at or after the cutoff) and ``bad_date``
    (submission date present but not parseable).  The reasons are listed once
    each, in ascending order.
    """
    year = repair_year(F.col("year"))
    ts = parse_submitted_date(F.col("submitted_date"))
    rt = F.col("report_type")
    checks = {
        "bad_date": F.col("submitted_date").isNotNull() & ts.isNull(),
        "bad_year": F.col("year").isNotNull() & year.isNull(),
        "late_year": F.coalesce(year >= F.lit(cutoff), F.lit(False)),
        "not_report": rt.isNull() | (rt != F.lit(REPORT_TYPE)),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[code], F.lit(code)) for code in QUARANTINE_REASONS]))
    return (
        raw.where(rt.isNull() | ~is_media(rt))
        .select("report_id", "ingested_at", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


__all__ = [
    "DROPPED_COLUMNS",
    "clean_reports",
    "dated_reports",
    "drop_columns",
    "filter_cutoff_keep_null",
    "filter_equals",
    "filter_in_lists",
    "filter_not_null",
    "filter_range",
    "only_reports",
    "quarantine_reasons",
    "type_reports",
    "typed_projection",
]
