"""Streaming jobs stop and restart without losing or repeating rows."""

from __future__ import annotations

import os

import pytest

from reportlens.operators.cleaning import clean_reports
from reportlens.operators.versions import latest_versions
from reportlens.snapshots import Snapshots
from reportlens.streaming import jobs
from reportlens.schema import RAW_SCHEMA


def _split_into_files(spark, src: str, landing: str, parts: int) -> list[str]:
    """Write the report table as ``parts`` files, one arrival each, into a staging folder."""
    df = spark.read.schema(RAW_SCHEMA).parquet(src)
    staged = os.path.join(landing, "_staged")
    df.repartition(parts, "report_id").write.parquet(staged)
    return sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))


def _arrive(landing: str, names: list[str]) -> None:
    staged = os.path.join(landing, "_staged")
    for name in names:
        os.link(os.path.join(staged, name), os.path.join(landing, name))


def test_clean_stream_restarts_without_loss_or_duplicates(spark, sf_tiny, scratch):
    src = f"{sf_tiny}/sighting_reports.parquet"
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    files = _split_into_files(spark, src, landing, 4)
    root = os.path.join(scratch, "stream")

    _arrive(landing, files[:2])
    jobs.run_clean_stream(jobs.report_stream(spark, landing), root).awaitTermination()
    _arrive(landing, files[2:])
    jobs.run_clean_stream(jobs.report_stream(spark, landing), root).awaitTermination()
    # A third start with nothing new must not add rows.
    jobs.run_clean_stream(jobs.report_stream(spark, landing), root).awaitTermination()

    got = spark.read.parquet(f"{root}/clean")
    expected = clean_reports(spark.read.schema(RAW_SCHEMA).parquet(src))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_current_versions_stream_matches_batch(spark, sf_tiny, scratch):
    src = f"{sf_tiny}/sighting_reports.parquet"
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    raw = spark.read.schema(RAW_SCHEMA).parquet(src)
    staged = os.path.join(landing, "_staged")
    # Newest versions arrive first and older ones afterwards, so late old versions must not win.
    raw.orderBy(raw.ingested_at.desc()).coalesce(1).write.parquet(os.path.join(staged, "x"))
    rows = raw.collect()
    half = len(rows) // 2
    ordered = sorted(rows, key=lambda r: r.ingested_at, reverse=True)
    spark.createDataFrame(ordered[:half], RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "a"))
    root = os.path.join(scratch, "current")
    jobs.run_current_versions(jobs.report_stream(spark, f"{landing}/*"), root).awaitTermination()
    spark.createDataFrame(ordered[half:], RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "b"))
    jobs.run_current_versions(jobs.report_stream(spark, f"{landing}/*"), root).awaitTermination()

    got = Snapshots(spark, f"{root}/current", RAW_SCHEMA).every()
    assert sorted(map(tuple, latest_versions(got).collect())) == sorted(map(tuple, latest_versions(raw).collect()))


@pytest.mark.parametrize(
    "job,counts",
    [
        (jobs.stream_state_class_counts, jobs.state_class_counts),
        (jobs.stream_ingest_day_counts, jobs.ingest_day_counts),
    ],
)
def test_running_counts_go_on_after_a_restart(spark, sf_tiny, scratch, job, counts):
    src = f"{sf_tiny}/sighting_reports.parquet"
    landing = os.path.join(scratch, "sighting_reports.parquet")
    os.makedirs(landing)
    files = _split_into_files(spark, src, landing, 4)
    root = os.path.join(scratch, "stream")
    for upto in (2, 4, 4):
        _arrive(landing, [f for f in files[:upto] if not os.path.exists(os.path.join(landing, f))])
        found = job(spark, scratch, root)
        arrived = spark.read.schema(RAW_SCHEMA).parquet(*(os.path.join(landing, f) for f in files[:upto]))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, counts(arrived).collect()))


def test_exact_path_glob_matches_only_that_path():
    assert jobs.exact_path_glob("/data/x/sighting_reports.parquet") == "/data/x/sighting_reports.parque[t]"
