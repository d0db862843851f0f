"""Column expressions and row helpers shared by the corpus operators.

A word is a maximal run of characters other than the space and U+0009..U+000D.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{WHITE}+"), "")


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as bigint; 0 for null."""
    return F.size(words(text)).cast("long")


def packed(df: DataFrame, carry: list[str] | None = None, **columns: Column) -> DataFrame:
    """``df`` with each row in the struct ``row``, beside the given columns.

    ``row`` holds the columns named in ``carry``, or all.  New columns can then
    not clash with any that the caller's table carries; ``select("row.*")``
    gives the table back.
    """
    return df.select(
        F.struct(*(F.col(f"`{name}`") for name in carry or df.columns)).alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )
