"""Repair of free-typed sighting years.

Typed years look like ``1995``, ``1995.0``, `` 1995 ``, ``Late 1970's``,
``1978-1979``, ``95``, ``19950`` or ``unsure``.  The repair is ordered: a
plain number is taken at face value (so ``19950`` stays 19950 and is later
rejected), and only text that is not a plain number falls back to its first
run of four digits.  A value is kept when it is whole and within the valid
range; everything else becomes null, so one bad row never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportlens.functions.text import plain_number_text

FOUR_DIGITS = r"[0-9]{4}"
_FIRST_FOUR_DIGITS = r"([0-9]{4})"


def candidate_year(text: Column) -> Column:
    """The numeric value of a plain-number text, else its first four digits, else null (double).

    Written as a ``coalesce`` so a plain number costs one regular expression
    and only other text tries the four-digit fallback.  ``regexp_extract``
    yields the empty string on no match, which ``try_cast`` turns into null.
    """
    numeric = plain_number_text(text).try_cast("double")
    recovered = F.regexp_extract(text, _FIRST_FOUR_DIGITS, 1).try_cast("double")
    return F.coalesce(numeric, recovered)


def valid_years(lo: int, hi: int) -> Column:
    """Map from each whole year in [lo, hi] as a double to the year as bigint.

    Built from two ``sequence`` calls, which the optimizer folds into one
    constant map.
    """
    years = F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"))
    return F.map_from_arrays(years.cast("array<double>"), years)


def repair_year(text: Column, lo: int = 1800, hi: int = 2025) -> Column:
    """Candidate year as bigint when whole and within [lo, hi], else null.

    "Whole and within range" is a lookup of the candidate among the valid
    years, so the candidate appears once in the expression; filters on the
    repaired year, into which the optimizer inlines it, then evaluate the
    regular expressions once per row.
    """
    return F.try_element_at(valid_years(lo, hi), candidate_year(text))
