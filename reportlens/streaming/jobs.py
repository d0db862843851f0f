"""Structured Streaming jobs over arriving report versions.

The source is a folder (or file) of Parquet report versions read with the
declared schema.  Every job keeps its progress in a checkpoint below the
shared folder, so a stopped job restarts where it left off:

- ``stream_clean_reports`` is stateless (filter + projection) into a Parquet
  file sink, whose commit log makes the output exactly-once.
- ``stream_state_class_counts`` and ``stream_ingest_day_counts`` are
  streaming aggregations with no watermark, so no row is ever dropped as
  late; their state holds one row per key (state x class, calendar day).
  Each micro-batch writes the full, small result as a committed snapshot.
- ``stream_current_reports`` merges every micro-batch into the table of
  current versions with ``foreachBatch``; merges are idempotent, so a
  re-run micro-batch changes nothing.

The jobs run with ``availableNow``: they process everything that has arrived
and stop, which is how a scheduled incremental load runs; with a processing
time trigger the same code runs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.operators import cleaning as cl
from reportlens.operators import versions as vs
from reportlens.schema import MEDIA_TYPE, PRESET, RAW_SCHEMA, REPORT_TYPE
from reportlens.session import run_dir
from reportlens.snapshots import Snapshots
from reportlens.sources.tables import REPORTS, table_path


def exact_path_glob(path: str) -> str:
    """A glob matching exactly ``path``, file or folder.

    A streaming file source needs a folder or a glob; bracketing the last
    character turns a single file's path into a glob that matches only it.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def report_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving report versions from the Parquet files at ``source`` (folder, file or glob)."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _source(base_dir: str) -> str:
    return exact_path_glob(table_path(base_dir, REPORTS))


def run_clean_stream(stream: DataFrame, root: str, cutoff: int = PRESET.year_cutoff):
    """Start appending the clean rows of ``stream`` to ``<root>/clean``; returns the running query."""
    clean = cl.clean_reports(stream, cutoff)
    return (
        clean.writeStream.format("parquet")
        .option("path", f"{root}/clean")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def stream_clean_reports(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Clean reports appended as report versions arrive; the clean table read back once caught up."""
    root = output or run_dir(spark, "stream_clean_reports")
    stream = report_stream(spark, _source(base_dir))
    query = run_clean_stream(stream, root)
    query.awaitTermination()
    schema = cl.clean_reports(spark.createDataFrame([], RAW_SCHEMA)).schema
    return spark.read.schema(schema).parquet(f"{root}/clean")


def _run_complete_aggregate(counts: DataFrame, root: str):
    """Run a streaming aggregation, writing its whole result per micro-batch as a committed snapshot."""
    snaps = Snapshots(counts.sparkSession, f"{root}/result", counts.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        snaps.commit(batch_id, batch)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return snaps.final()


def state_class_counts(stream: DataFrame) -> DataFrame:
    """Running counts of report rows per (state, class), whatever their year."""
    rows = stream.where(
        (F.col("report_type") == F.lit(REPORT_TYPE)) & F.col("state").isNotNull() & F.col("report_class").isNotNull()
    )
    return rows.groupBy("state", "report_class").agg(F.count(F.lit(1)).alias("n"))


def ingest_day_counts(stream: DataFrame) -> DataFrame:
    """Running arrivals per calendar day of ingestion, split by report type."""
    rt = F.col("report_type")
    is_report = F.coalesce(rt == F.lit(REPORT_TYPE), F.lit(False))
    is_media = F.coalesce(rt == F.lit(MEDIA_TYPE), F.lit(False))
    return stream.groupBy(F.to_date("ingested_at").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_report).alias("n_reports"),
        F.count_if(is_media).alias("n_media"),
        F.count_if(~is_report & ~is_media).alias("n_other"),
    )


def stream_state_class_counts(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Report counts per state and class over the arriving stream, as of the last processed batch."""
    root = output or run_dir(spark, "stream_state_class_counts")
    return _run_complete_aggregate(state_class_counts(report_stream(spark, _source(base_dir))), root)


def stream_ingest_day_counts(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Arrivals per day of ingestion, split into reports, media articles and others; late rows included."""
    root = output or run_dir(spark, "stream_ingest_day_counts")
    return _run_complete_aggregate(ingest_day_counts(report_stream(spark, _source(base_dir))), root)


def run_current_versions(stream: DataFrame, root: str):
    """Start adding each micro-batch's newest versions to a committed table; returns the running query."""
    spark = stream.sparkSession
    snaps = Snapshots(spark, f"{root}/current", RAW_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        snaps.commit(batch_id, vs.latest_versions(batch))

    return (
        stream.writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_current_reports(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The current version of each report, upserted by report number as versions arrive."""
    root = output or run_dir(spark, "stream_current_reports")
    query = run_current_versions(report_stream(spark, _source(base_dir)), root)
    query.awaitTermination()
    return vs.latest_versions(Snapshots(spark, f"{root}/current", RAW_SCHEMA).every())
