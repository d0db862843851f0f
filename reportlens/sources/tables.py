"""Readers for the report table, its follow-up forms and the lookup tables.

Tables are Parquet.  A file that lacks a declared column, or holds one with a
type that cannot be converted, is refused with an error that names the column.
Reads are lazy: Catalyst prunes every column a job does not use and pushes
filters on raw columns into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reportlens.schema import RAW_SCHEMA

REPORTS = "sighting_reports"
LABEL_ORDERS = "label_orders"
STATE_COHORTS = "state_cohorts"
FOLLOWUPS = "report_followups"
STATE_BEARS = "state_bears"

LABEL_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

STATE_COHORTS_SCHEMA = T.StructType(
    [T.StructField("cohort", T.StringType()), T.StructField("state", T.StringType())]
)

FOLLOWUPS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("report_class", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

STATE_BEARS_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("bear_population", T.LongType()),
        T.StructField("area_km2", T.LongType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from the Parquet table at ``path``; every one must be there."""
    return spark.read.parquet(path).select(*schema.names).to(schema)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The raw report table at ``path`` with its declared schema."""
    return read_declared(spark, path, RAW_SCHEMA)


def read_label_orders(spark: SparkSession, path: str) -> DataFrame:
    """Ordered label domains: (domain, label, ordinal)."""
    return read_declared(spark, path, LABEL_ORDERS_SCHEMA)


def read_state_cohorts(spark: SparkSession, path: str) -> DataFrame:
    """Named groups of states: (cohort, state)."""
    return read_declared(spark, path, STATE_COHORTS_SCHEMA)


class ReportTables:
    """The tables of one report load, located in one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @property
    def reports_path(self) -> str:
        return table_path(self.base_dir, REPORTS)

    def reports(self) -> DataFrame:
        return read_reports(self.spark, self.reports_path)

    def label_orders(self) -> DataFrame:
        return read_label_orders(self.spark, table_path(self.base_dir, LABEL_ORDERS))

    def state_cohorts(self) -> DataFrame:
        return read_state_cohorts(self.spark, table_path(self.base_dir, STATE_COHORTS))

    def followups(self) -> DataFrame:
        return read_declared(self.spark, table_path(self.base_dir, FOLLOWUPS), FOLLOWUPS_SCHEMA)

    def state_bears(self) -> DataFrame:
        return read_declared(self.spark, table_path(self.base_dir, STATE_BEARS), STATE_BEARS_SCHEMA)
