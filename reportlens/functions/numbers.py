"""Percents and buckets.

``percent_1dp`` rounds a count ratio to one decimal, half to even, on the exact
rational value: it works on integers only, so the result does not depend on
floating-point representation or on the engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_1dp(a: Column, b: Column) -> Column:
    """Round half to even of ``a / b * 100`` to one decimal; null when ``b`` is 0 or null."""
    num = a.cast("bigint") * F.lit(1000)
    den = b.cast("bigint")
    r = F.pmod(num, den)
    # (num - r) is an exact multiple of den, so the quotient is an integer.
    q = F.rint((num - r) / den).cast("bigint")
    twice = r * F.lit(2)
    rounded = F.when(twice > den, q + 1).when((twice == den) & (q % 2 != 0), q + 1).otherwise(q)
    return F.when(den > 0, rounded.cast("double") / F.lit(10.0))


def ratio_percent(a: Column, b: Column) -> Column:
    """Unrounded ``a / b * 100`` as double; null when ``b`` is 0 or null."""
    return F.when(b.cast("double") != 0, a.cast("double") / b.cast("double") * F.lit(100.0))


def decade(year: Column, width: int = 10) -> Column:
    """Year rounded down to a multiple of ``width`` (floor, also for negative years)."""
    return (F.floor(year / F.lit(width)) * F.lit(width)).cast("bigint")
