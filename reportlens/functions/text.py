"""Text helpers shared by the year and date repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WS_CLASS = r"[ \t\n\r\f\x0B]"

# A plain decimal number: optional sign, digits with optional point and
# fraction (or a bare fraction), optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# The same, allowing surrounding white space; group 1 is the number itself.
PADDED_NUMBER = rf"^{WS_CLASS}*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?){WS_CLASS}*$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (``trim`` only removes spaces)."""
    return F.regexp_replace(c, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_plain_number(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number; null for null text."""
    return c.rlike(PADDED_NUMBER)


def plain_number_text(c: Column) -> Column:
    """The trimmed text when it is a plain decimal number, else the empty string."""
    return F.regexp_extract(c, PADDED_NUMBER, 1)
