"""Reading headered CSV exports of reports the way the reporting source's reader does.

- Records may contain quoted commas, doubled quotes and line breaks
  (``multiLine``); white space inside values is kept.
- Every field is read as text first; a value exactly equal to one of the
  missing-value tokens below becomes null, then the typed columns are cast.
- A repeated header name gets the suffix ``.1``, ``.2``, ... in order of
  appearance (Spark's reader instead suffixes every copy with its position).

A multi-line CSV file cannot be split between tasks, so large exports should
arrive as many files (or as Parquet); each file is then one task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.schema import RAW_FIELDS

# Text read as missing: the empty string and the common NA spellings.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

CSV_OPTIONS: Mapping[str, str] = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def source_names(spark_names: Sequence[str]) -> list[str]:
    """Undo Spark's renaming of repeated headers and apply ``.1``, ``.2`` suffixes instead.

    Spark renames every copy of a repeated header (compared without case) to
    the name followed by its position; a name ending in its own position whose
    stem occurs more than once is such a copy.
    """
    stems = []
    for pos, name in enumerate(spark_names):
        suffix = str(pos)
        stems.append(name[: -len(suffix)] if name.endswith(suffix) and len(name) > len(suffix) else None)
    lowered = [s.lower() if s is not None else None for s in stems]
    originals = [
        stems[i] if stems[i] is not None and lowered.count(lowered[i]) > 1 else name
        for i, name in enumerate(spark_names)
    ]
    seen: dict[str, int] = {}
    out = []
    for name in originals:
        k = seen.get(name, 0)
        out.append(name if k == 0 else f"{name}.{k}")
        seen[name] = k + 1
    return out


def to_column_name(header: str) -> str:
    """Snake-case column name for a header: ``Nearest Town`` -> ``nearest_town``, ``Observed.1`` -> ``observed_1``."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text with missing-value tokens nulled; header names as the source reader gives them."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    names = source_names(df.columns)
    df = df.toDF(*names)
    tokens = list(MISSING_TOKENS)
    return df.select(
        *[F.when(F.col(f"`{n}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{n}`")).alias(n) for n in names]
    )


def read_reports_csv(spark: SparkSession, path: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """A report export read from CSV: tokens nulled, headers snake-cased, listed columns cast.

    ``types`` maps column names to Spark SQL types (default: ``report_id``
    bigint and ``ingested_at`` timestamp_ntz); other columns stay text.
    """
    types = dict(types or {"report_id": "bigint", "ingested_at": "timestamp_ntz"})
    text = read_csv_text(spark, path)
    cols = []
    for header in text.columns:
        name = to_column_name(header)
        c = F.col(f"`{header}`")
        cols.append((c.cast(types[name]) if name in types else c).alias(name))
    return text.select(*cols)


# Headers of the source's own exports.  ``Observed`` occurs twice there; the
# reader calls the second ``Observed.1``.
EXPORT_HEADERS: Mapping[str, str] = {name: name.replace("_", " ").title() for name, _ in RAW_FIELDS} | {
    "report_class": "Class",
    "date_text": "Date",
    "a_g_references": "A & G References",
    "observed_1": "Observed.1",
}


def read_source_export(spark: SparkSession, path: str) -> DataFrame:
    """The report table from an export with the source's own headers, in any order.

    Missing-value tokens become null and the key and arrival columns are cast.
    An export that lacks a header is refused with an error naming it.
    """
    text = read_csv_text(spark, path)
    absent = [header for header in EXPORT_HEADERS.values() if header not in text.columns]
    if absent:
        raise ValueError(f"the export at {path} lacks the headers: {', '.join(absent)}")
    return text.select(*(F.col(f"`{EXPORT_HEADERS[name]}`").cast(kind).alias(name) for name, kind in RAW_FIELDS))
