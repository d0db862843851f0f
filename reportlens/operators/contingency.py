"""Contingency tables in long form.

A two-way table over a short, known label list (seasons, classes) is one
aggregate grouped by the row key with one ``count_if`` per label, then
unpivoted with ``inline``.  That is a single shuffle with map-side partial
aggregation, where ``pivot`` would need two, and it never builds a product of
two tables: the grid comes out of the aggregate rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlens.functions import percent_1dp, ratio_percent
from reportlens.schema import CLASS_A, CLASS_B, CLASS_C


def domain_labels(label_orders: DataFrame, domain: str) -> list[tuple[str, int]]:
    """The ordered labels of one domain of the small, fixed label-order table, as (label, ordinal)."""
    rows = (
        label_orders.where(F.col("domain") == F.lit(domain))
        .select("label", "ordinal")
        .distinct()
        .orderBy("ordinal", "label")
        .collect()
    )
    return [(r["label"], r["ordinal"]) for r in rows]


def crosstab_wide(
    df: DataFrame,
    row: str,
    column: str,
    labels: Sequence[tuple[str, int]],
    weight: str | None = None,
    require_value: bool = False,
) -> DataFrame:
    """One row per ``row`` value with one count column (``_c<i>``) per label.

    With ``weight``, ``df`` is a table of counts and each row counts ``weight``
    times.  With ``require_value``, only row values having some non-null
    ``column`` are kept; the test runs after the aggregate, so a shared count
    table upstream is not filtered differently for this use.
    """
    if weight is None:
        aggs = [F.count_if(F.col(column) == F.lit(lab)).alias(f"_c{i}") for i, (lab, _) in enumerate(labels)]
    else:
        aggs = [
            F.coalesce(F.sum(F.when(F.col(column) == F.lit(lab), F.col(weight))), F.lit(0)).cast("bigint").alias(f"_c{i}")
            for i, (lab, _) in enumerate(labels)
        ]
    if not require_value:
        return df.groupBy(row).agg(*aggs) if aggs else df.select(row).distinct()
    w = F.lit(1) if weight is None else F.col(weight)
    seen = F.coalesce(F.sum(F.when(F.col(column).isNotNull(), w)), F.lit(0)).alias("_seen")
    return df.groupBy(row).agg(*aggs, seen).where(F.col("_seen") > 0).drop("_seen")


def wide_to_long(
    wide: DataFrame,
    row: str,
    column: str,
    labels: Sequence[tuple[str, int]],
    absent_label: str = "null",
    with_ordinal: bool = False,
) -> DataFrame:
    """Unpivot ``crosstab_wide`` output to (row, label, [ordinal,] n); see ``crosstab_long``."""
    cells = F.array(
        *[
            F.struct(F.lit(lab).alias(column), F.lit(ordn).cast("int").alias("ordinal"), F.col(f"_c{i}").alias("n"))
            for i, (lab, ordn) in enumerate(labels)
        ]
    ).cast(f"array<struct<`{column}`: string, ordinal: int, n: bigint>>")  # gives no labels a type too
    long = wide.select(row, F.inline(cells))
    if absent_label == "null":
        # Null a label's cells when it occurs for no row; the window holds one
        # row per row value of that label.
        seen = F.sum("n").over(Window.partitionBy(column))
        long = long.withColumn("n", F.when(seen > 0, F.col("n")))
    cols = [row, column] + (["ordinal"] if with_ordinal else []) + ["n"]
    return long.select(*cols)


def crosstab_long(
    df: DataFrame,
    row: str,
    column: str,
    labels: Sequence[tuple[str, int]],
    absent_label: str = "null",
    with_ordinal: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Counts of ``row`` by the listed labels of ``column``, one output row per (row, label).

    Cells are 0 when the pair does not occur.  With ``absent_label='null'`` a
    label that occurs for no row at all gets null in every cell (it was added
    by the label list, not observed); with ``'zero'`` it stays 0.  Values of
    ``column`` outside the list are not output; an empty list gives an empty
    table.  With ``weight``, ``df`` is a
    table of counts and each row counts ``weight`` times.
    """
    wide = crosstab_wide(df, row, column, labels, weight)
    return wide_to_long(wide, row, column, labels, absent_label, with_ordinal)


def class_counts(df: DataFrame, row: str) -> DataFrame:
    """Per ``row`` value: class A, B and C counts and the count of any non-null class."""
    cls = F.col("report_class")
    return (
        df.where(cls.isNotNull())
        .groupBy(row)
        .agg(
            F.count_if(cls == F.lit(CLASS_A)).alias("class_a"),
            F.count_if(cls == F.lit(CLASS_B)).alias("class_b"),
            F.count_if(cls == F.lit(CLASS_C)).alias("class_c"),
            F.count(F.lit(1)).alias("total"),
        )
    )


def class_counts_from_cells(cells: DataFrame, row: str, n: str = "n", keep_empty: bool = False) -> DataFrame:
    """``class_counts`` from a table of (row, report_class, n) counts.

    Null classes are excluded inside the sums and rows without any known class
    are dropped after the aggregate, so the count table is read unfiltered.
    With ``keep_empty`` those rows stay (with zero counts) and ``n_rows``
    counts all rows, known class or not.
    """
    cls = F.col("report_class")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col(n))), F.lit(0)).cast("bigint")

    aggs = [
        total(cls == F.lit(CLASS_A)).alias("class_a"),
        total(cls == F.lit(CLASS_B)).alias("class_b"),
        total(cls == F.lit(CLASS_C)).alias("class_c"),
        total(cls.isNotNull()).alias("total"),
    ]
    if keep_empty:
        return cells.groupBy(row).agg(*aggs, F.sum(n).cast("bigint").alias("n_rows"))
    return cells.groupBy(row).agg(*aggs).where(F.col("total") > 0)


def crosstab_total_share(df: DataFrame, row: str = "state", from_cells: bool = False) -> DataFrame:
    """Class counts per row with total and class A percent; class C is in the denominator.

    ``df`` holds report rows, or (row, report_class, n) counts when ``from_cells``.
    """
    counts = class_counts_from_cells(df, row) if from_cells else class_counts(df, row)
    return counts.select(
        row, "class_a", "class_b", "class_c", "total", percent_1dp(F.col("class_a"), F.col("total")).alias("pct_class_a")
    )


def row_percent_ab(df: DataFrame, row: str = "state", weight: str | None = None) -> DataFrame:
    """Class A and class B percent of A + B rows per row value; class C excluded, unrounded.

    With ``weight``, ``df`` is a table of counts and each row counts ``weight`` times.
    """
    cls = F.col("report_class")
    w = F.lit(1) if weight is None else F.col(weight)
    ab = df.groupBy(row).agg(
        F.coalesce(F.sum(F.when(cls == F.lit(CLASS_A), w)), F.lit(0)).alias("n_a"),
        F.coalesce(F.sum(F.when(cls.isin(CLASS_A, CLASS_B), w)), F.lit(0)).alias("n_ab"),
    )
    return ab.select(
        row,
        ratio_percent(F.col("n_a"), F.col("n_ab")).alias("pct_class_a"),
        ratio_percent(F.col("n_ab") - F.col("n_a"), F.col("n_ab")).alias("pct_class_b"),
    )
