"""Parsing of mixed-format submission dates.

Submission dates arrive mostly as ``Saturday, November 12, 2005.`` but also as
``2005-11-12``, ``11/12/2005``, ``Nov 12, 2005``, lower-case forms, two-digit
years, impossible dates and phrases.  After surrounding white space, one
leading ``Word, `` weekday and one trailing dot, the text must have one of
three shapes with a four-digit year; one regular expression checks all of
that, and its groups give the year, month and day.  ``try_make_timestamp_ntz``
returns null for dates that do not exist.  Anything else is null, never a
guess, and nothing throws, so no exception is raised per bad row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportlens.functions.text import WS_CLASS
from reportlens.schema import MONTH_NAMES

# "November 12, 2005" / "Nov 12, 2005" (any case)
NAMED_MONTH = r"([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})"
# "2005-11-12"
ISO_DATE = r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
# "11/12/2005"
US_DATE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"

# The whole accepted text: optional surrounding white space, one optional
# leading "Word, " weekday, one of the three shapes, one optional trailing dot.
SUBMITTED_DATE = rf"^{WS_CLASS}*(?:[A-Za-z]+, )?(?:{NAMED_MONTH}|{ISO_DATE}|{US_DATE})[.]?{WS_CLASS}*$"
# Groups of SUBMITTED_DATE rewritten to "year|month|day" (a group that did not take part is empty).
_AS_PARTS = "$3$4$9|$1$5$7|$2$6$8"


def _month_lookup() -> Column:
    """Map from lower-case month name or three-letter abbreviation to its number."""
    pairs = []
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name.lower()), F.lit(number)]
        if len(name) > 3:
            pairs += [F.lit(name[:3].lower()), F.lit(number)]
    return F.create_map(*pairs)


def parse_submitted_date(text: Column) -> Column:
    """Midnight (timestamp_ntz) of the date the text names, or null.

    One match decides whether the text has an accepted shape; one rewrite
    turns any accepted text into ``year|month|day``, whose month is a number
    or a month name.
    """
    parts = F.split(F.when(text.rlike(SUBMITTED_DATE), F.regexp_replace(text, SUBMITTED_DATE, _AS_PARTS)), r"\|")
    year = parts[0].try_cast("int")
    month_text = parts[1]
    month = F.coalesce(month_text.try_cast("int"), F.try_element_at(_month_lookup(), F.lower(month_text)))
    day = parts[2].try_cast("int")
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
