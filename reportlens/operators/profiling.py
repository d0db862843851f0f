"""Profiling and data-quality operators.

Each profile is one aggregate over its input: per-column counts are computed
side by side in a single ``agg`` (one scan, one partial aggregate per task)
and only then reshaped into one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlens.functions import percent_1dp


def _melt(wide: DataFrame, rows: Sequence[tuple[int, str, str]], value_type: str = "bigint") -> DataFrame:
    """One output row per (position, column_name, wide column holding its value)."""
    cells = F.array(
        *[
            F.struct(
                F.lit(pos).cast("int").alias("position"),
                F.lit(name).alias("column_name"),
                F.col(src).cast(value_type).alias("value"),
            )
            for pos, name, src in rows
        ]
    )
    return wide.select(F.col("_rows"), F.inline(cells))


def column_counts(df: DataFrame, kind: str) -> DataFrame:
    """(position, column_name, value, _rows) per column, with ``value`` the non-null or null count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        c = F.col(f"`{name}`")
        aggs.append((F.count(c) if kind == "non_null" else F.count_if(c.isNull())).alias(f"_c{i}"))
    wide = df.agg(*aggs)
    return _melt(wide, [(i + 1, name, f"_c{i}") for i, name in enumerate(df.columns)])


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and non-null count of every column."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = column_counts(df, "non_null")
    type_map = F.create_map(*[x for name, t in types.items() for x in (F.lit(name), F.lit(t))])
    return counts.select(
        "position",
        "column_name",
        F.element_at(type_map, F.col("column_name")).alias("data_type"),
        F.col("value").alias("n_non_null"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Columns with at least one null: count, percent (1 decimal, half even) and rank, worst first."""
    counts = column_counts(df, "null").where(F.col("value") > 0)
    pct = percent_1dp(F.col("value"), F.col("_rows"))
    ranked = counts.select("position", "column_name", F.col("value").alias("n_null"), pct.alias("pct_null"))
    order = Window.orderBy(F.col("pct_null").desc(), F.col("n_null").desc(), F.col("position").asc())
    return ranked.select("column_name", "n_null", "pct_null", F.row_number().over(order).cast("int").alias("rank"))


def sparse_columns(df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Columns whose null fraction is strictly above ``threshold``."""
    counts = column_counts(df, "null")
    frac = F.col("value").cast("double") / F.col("_rows").cast("double")
    return counts.where(F.col("_rows") > 0).select("column_name", frac.alias("null_fraction")).where(
        F.col("null_fraction") > F.lit(threshold)
    )


def null_rates(df: DataFrame, columns: Sequence[str], stage: str, rows: Column | None = None) -> list[Column]:
    """Aggregate columns for the null count of each listed column among rows matching ``rows``."""
    keep = F.lit(True) if rows is None else rows
    return [F.count_if(keep & F.col(c).isNull()).alias(f"{stage}:{c}") for c in columns]


def end_rows(df: DataFrame, keys: Sequence[str], n: int, last: bool = False) -> DataFrame:
    """The first or ``last`` ``n`` rows in ascending order of ``keys``, ranked 1..n in that order.

    The rows' first keys are found in a scan of the key columns alone; only
    their rows are then read whole, by a filter that reaches the file scan.
    """
    order = [F.col(k).desc() if last else F.col(k).asc() for k in keys]
    ends = {row[0] for row in df.select(*keys).orderBy(*order).limit(n).collect()}
    found = df.where(F.col(keys[0]).isin(*ends)).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*[F.col(k).asc() for k in keys]))
    return found.withColumn("row_rank", rank.cast("int"))


def first_distinct(df: DataFrame, column: str, order_key: str, n: int) -> DataFrame:
    """The first ``n`` distinct values of ``column`` by their smallest ``order_key``, ranked."""
    firsts = df.groupBy(column).agg(F.min(order_key).alias("_first"))
    order = [F.col("_first").asc(), F.col(column).asc()]
    top = firsts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "_first")


def metrics_rows(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Reshape a one-row table into (metric, value double) rows, in the order given."""
    cells = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    return wide.select(F.inline(cells))
