"""Column expressions: text trimming, year repair, mixed-date parsing and percents.

Every function maps Columns to a Column built from Spark built-ins, so it runs
inside whole-stage code generation with no Python in the data path.
"""

from reportlens.functions.dates import parse_submitted_date
from reportlens.functions.numbers import decade, percent_1dp, ratio_percent
from reportlens.functions.text import is_plain_number, strip_ws
from reportlens.functions.years import candidate_year, repair_year

__all__ = [
    "candidate_year",
    "decade",
    "is_plain_number",
    "parse_submitted_date",
    "percent_1dp",
    "ratio_percent",
    "repair_year",
    "strip_ws",
]
