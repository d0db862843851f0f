"""The report table's schema, the column groups of each stage and the analysis preset.

This is the only module that knows the layout of a sighting-report table.
Operators take column names as parameters; the named jobs in ``plans`` pass
the names and constants defined here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw report table as the reporting source exports it: (name, Spark SQL type).
RAW_FIELDS: tuple[tuple[str, str], ...] = (
    ("report_id", "bigint"),
    ("ingested_at", "timestamp_ntz"),
    ("report_type", "string"),
    ("report_class", "string"),
    ("year", "string"),
    ("season", "string"),
    ("month", "string"),
    ("state", "string"),
    ("county", "string"),
    ("nearest_town", "string"),
    ("nearest_road", "string"),
    ("submitted_date", "string"),
    ("date_text", "string"),
    ("author", "string"),
    ("media_source", "string"),
    ("source_url", "string"),
    ("media_issue", "string"),
    ("observed_1", "string"),
    ("a_g_references", "string"),
    ("title", "string"),
    ("observed", "string"),
    ("also_noticed", "string"),
    ("other_witnesses", "string"),
    ("other_stories", "string"),
    ("time_and_conditions", "string"),
    ("environment", "string"),
    ("location_details", "string"),
    ("follow_up", "string"),
)

RAW_COLUMNS: tuple[str, ...] = tuple(name for name, _ in RAW_FIELDS)

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
}

RAW_SCHEMA = T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in RAW_FIELDS])

# The six article columns that are almost always empty on sighting reports.
SPARSE_COLUMNS: tuple[str, ...] = (
    "author",
    "media_source",
    "source_url",
    "media_issue",
    "observed_1",
    "a_g_references",
)

# Everything the cleaning job removes: the sparse article columns, the report
# type (constant after filtering) and the free-text day of the sighting.
DROPPED_COLUMNS: tuple[str, ...] = ("report_type", "date_text") + SPARSE_COLUMNS

# Column order of the typed and clean stages: raw order without the dropped
# columns, with the repaired ``year`` in place and the parsed date appended.
TYPED_COLUMNS: tuple[str, ...] = tuple(c for c in RAW_COLUMNS if c not in DROPPED_COLUMNS) + ("submitted_ts",)

# Columns the analyses read; persisting only these keeps the narrative text
# out of cached or checkpointed intermediate tables.
ANALYSIS_COLUMNS: tuple[str, ...] = (
    "report_id",
    "ingested_at",
    "report_class",
    "year",
    "season",
    "month",
    "state",
    "submitted_ts",
)

REPORT_TYPE = "Report"
MEDIA_TYPE = "Media Article"
CLASS_A, CLASS_B, CLASS_C = "Class A", "Class B", "Class C"

# English month names in calendar order; three-letter forms are their first three letters.
MONTH_NAMES: tuple[str, ...] = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


@dataclass(frozen=True)
class Preset:
    """Thresholds and labels of the standard sighting-report analysis."""

    sparse_threshold: float = 0.9
    min_valid_year: int = 1800
    max_valid_year: int = 2025
    year_cutoff: int = 2020
    fence_multiplier: float = 1.5
    histogram_bins: int = 50
    top_listing: int = 15
    top_crosstab: int = 10
    stats_start_year: int = 1990
    timeline_start_year: int = 1950
    marker_year: int = 1995
    era_breaks: tuple[int, int] = (1995, 2010)
    summer_fall: tuple[str, ...] = ("Summer", "Fall")
    named_labels: tuple[tuple[str, str, str], ...] = (
        ("n_summer", "season", "Summer"),
        ("n_fall", "season", "Fall"),
        ("n_october", "month", "October"),
    )
    approx_accuracy: int = 1000


PRESET = Preset()
