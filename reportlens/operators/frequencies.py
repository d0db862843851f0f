"""Frequency operators: value counts, top-k, label-ordered counts.

Counts are hash aggregates with a partial (map-side) step, so a hot category
(one state holding a third of all rows) is reduced to one row per task before
the shuffle.  Top-k sorts only the aggregated counts and keeps ``k`` rows
(``TakeOrderedAndProject``); the result has a proven size bound of ``k`` rows
and is the only side these operators broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlens.functions import decade


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per non-null value of ``column``: (column, n)."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per combination of non-null keys."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, column: str, k: int, rank_name: str = "rank") -> DataFrame:
    """The ``k`` most frequent non-null values: (rank, column, n).

    Ties are broken by the value ascending, and ties at the cut do not extend
    the list, so the result is deterministic and at most ``k`` rows.
    """
    counts = value_counts(df, column)
    top = counts.orderBy(F.col("n").desc(), F.col(column).asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col(column).asc())
    return top.select(F.row_number().over(order).cast("int").alias(rank_name), column, "n")


def top_k_from_counts(cells: DataFrame, column: str, k: int, rank_name: str = "rank", n: str = "n") -> DataFrame:
    """Top-k values of ``column`` from a table of counts by ``column`` and other keys.

    Totals per value are the sum of its cells, so a finer count table (for
    instance state by class) yields the state ranking without another scan.
    ``cells`` must not hold null values of ``column``.  Adding no filter of its
    own keeps this branch's plan identical to other uses of ``cells``, so
    Spark computes the shared count stage once.
    """
    totals = cells.groupBy(column).agg(F.sum(n).cast("bigint").alias("n"))
    top = totals.orderBy(F.col("n").desc(), F.col(column).asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col(column).asc())
    return top.select(F.row_number().over(order).cast("int").alias(rank_name), column, "n")


def restrict_to_top(df: DataFrame, column: str, k: int) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among its ``k`` most frequent values.

    The top-k table has at most ``k`` rows, so it is broadcast into a
    left-semi join and the large side is never shuffled.
    """
    top = top_k(df, column, k).select(column)
    return df.join(F.broadcast(top), on=column, how="left_semi")


def counts_on_domain(
    df: DataFrame, column: str, domain: DataFrame, label: str = "label", ordinal: str = "ordinal"
) -> DataFrame:
    """Counts conformed to an ordered label list: one row per label, absent labels null.

    Values outside the domain drop out; labels that never occur get a null
    count, not zero.  The domain is joined to the aggregated counts, so the
    join's inputs are both small.
    """
    counts = value_counts(df, column)
    return (
        domain.select(F.col(label).alias(column), F.col(ordinal).alias("ordinal"))
        .join(counts, on=column, how="left")
        .select(column, "ordinal", "n")
    )


def off_domain_values(df: DataFrame, column: str, domain_labels: DataFrame, label: str = "label") -> DataFrame:
    """Non-null values of ``column`` that are not exactly a domain label, with counts."""
    counts = value_counts(df, column, "n_rows")
    labels = domain_labels.select(F.col(label).alias(column))
    return counts.join(labels, on=column, how="left_anti")


def top_value(df: DataFrame, column: str) -> DataFrame:
    """The most frequent non-null value and its count; ties go to the smallest value."""
    return value_counts(df, column).orderBy(F.col("n").desc(), F.col(column).asc()).limit(1)


def label_counts(df: DataFrame, labels: Iterable[tuple[str, str, str]]) -> DataFrame:
    """One row of counts of named labels: ``(output_name, column, label)`` each, zero when absent."""
    aggs: list[Column] = [
        F.count_if(F.col(column) == F.lit(value)).alias(name) for name, column, value in labels
    ]
    return df.agg(*aggs)


def decade_counts(dated: DataFrame, year: str = "year") -> DataFrame:
    """Rows per decade of known years."""
    return group_counts(dated.select(decade(F.col(year)).alias("decade")), ["decade"])


def share_of_known(df: DataFrame, column: str, pct) -> DataFrame:
    """Each non-null value's count and its percent of all non-null values.

    ``pct`` maps (count, total) Columns to the percent Column.  The total is a
    window sum over the aggregated counts, which hold one row per value.
    """
    counts = value_counts(df, column)
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(column, "n", pct(F.col("n"), total).alias("pct"))
