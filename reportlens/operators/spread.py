"""Distinct counts over any span of days, from one small summary per day.

A day's summary holds a sketch of each counted thing.  Sketches of several days
merge into that of the whole span, and those of new arrivals into stored ones,
so old rows are never read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketches of 2**14 registers are off by 0.8% as a rule; small counts are all but exact.
REGISTERS = 14


def daily_summaries(df: DataFrame, day: Column, counted: dict[str, list[str]]) -> DataFrame:
    """``day`` with a sketch per name in ``counted`` of the distinct values of the columns given for it.

    Values with a null part are left out, as are rows without a day.
    """
    complete = lambda columns: reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
    sketches = [
        F.hll_sketch_agg(F.when(complete(columns), F.xxhash64(*columns)), F.lit(REGISTERS)).alias(name)
        for name, columns in counted.items()
    ]
    return df.where(day.isNotNull()).groupBy(day.alias("day")).agg(*sketches)


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """One row of merged sketches for each value of ``keys``, ``day`` if none are given."""
    keys = keys or ("day",)
    sketches = [F.hll_union_agg(c).alias(c) for c in summaries.columns if c not in (*keys, "day")]
    return summaries.groupBy(*keys).agg(*sketches)


def add_arrivals(summaries: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Stored summaries with those of newly arrived rows merged in; arrivals seen before change nothing."""
    return merge_summaries(summaries.unionByName(arrivals))


def distinct_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row with the distinct counts over the days from ``first`` to ``last``."""
    within = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    names = [c for c in summaries.columns if c != "day"]
    return within.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).alias(c) for c in names])
