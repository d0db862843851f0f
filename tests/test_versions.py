"""Latest versions, repeated reports and batch merges on hand-made report versions."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reportlens.operators import versions as vs
from reportlens.plans.cleaning import compact_clean_reports, upsert_clean_reports
from reportlens.schema import RAW_FIELDS, RAW_SCHEMA


def version(report_id, day, report_type="Report", year="1999"):
    arrival = day and dt.datetime(2000, 1, day)
    values = {"report_id": report_id, "ingested_at": arrival, "report_type": report_type, "year": year}
    return tuple(values.get(name) for name, _ in RAW_FIELDS)


def test_latest_version_and_repeats(spark):
    rows = [version(1, 1), version(1, 3, year="2001"), version(1, 3, year="2001"), version(2, 2), version(3, 5)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    latest = {r.report_id: (r.ingested_at.day, r.year) for r in vs.latest_versions(df).collect()}
    assert latest == {1: (3, "2001"), 2: (2, "1999"), 3: (5, "1999")}
    reps = [tuple(r)[:3] for r in vs.repeated_keys(df).collect()]
    assert reps == [(1, 3, 2)]


def test_upsert_removes_reports_whose_newest_version_fails(spark, scratch):
    import os

    base = os.path.join(scratch, "tables")
    rows = [
        version(1, 1),
        version(1, 9, report_type="Media Article"),  # newest version is an article: leaves the table
        version(2, 2, year="2010"),
        version(2, 8, year="2022"),  # moved past the cutoff: leaves the table
        version(3, 3),
        version(3, 3),  # an exact repeat
        version(4, 7, year="Late 1970's"),
    ]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{base}/sighting_reports.parquet")
    out = os.path.join(scratch, "upsert")
    result = sorted(map(tuple, upsert_clean_reports(spark, base, output=out, n_batches=3).collect()))
    assert [(r[0], r[3]) for r in result] == [(3, 1999), (4, 1970)]
    # A second run over the same folder resumes from the committed batches and changes nothing.
    again = upsert_clean_reports(spark, base, output=out, n_batches=3)
    assert sorted(map(tuple, again.collect())) == result


def test_upsert_goes_on_with_what_arrived_since(spark, scratch):
    import os

    base, out = os.path.join(scratch, "tables"), os.path.join(scratch, "upsert")
    first = [version(i, i) for i in range(1, 9)]
    later = [version(i, 8) for i in (20, 21)] + [version(2, 9, year="1980"), version(3, 10, "Media Article"), version(22, 12)]
    for rows in (first, later):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/sighting_reports.parquet")
        resumed = sorted(map(tuple, upsert_clean_reports(spark, base, output=out, n_batches=3).collect()))
        assert resumed == sorted(map(tuple, upsert_clean_reports(spark, base).collect()))
    assert [r[0] for r in resumed] == [1, 2, 4, 5, 6, 7, 8, 20, 21, 22]


def test_waiting_batches_are_written_in_one_pass(spark, scratch):
    import os

    from reportlens.snapshots import Snapshots

    base, out = os.path.join(scratch, "tables"), os.path.join(scratch, "upsert")
    rows = [version(i % 4, i) for i in range(1, 13)]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{base}/sighting_reports.parquet")
    upsert_clean_reports(spark, base, output=out, n_batches=3)
    arrivals = Snapshots(spark, f"{out}/arrivals", RAW_SCHEMA)
    batches = {os.path.dirname(f) for f in arrivals.every().inputFiles()}
    assert len(batches) == 3 and len({os.path.dirname(b) for b in batches}) == 1
    days = [sorted(r.ingested_at.day for r in arrivals.read(i).collect()) for i in range(3)]
    # Each batch has the newest version of every report that arrived in it, and begins after the batch before.
    assert all(a[-1] < b[0] for a, b in zip(days, days[1:])) and days[-1] == [9, 10, 11, 12]


def test_merges_go_on_after_compaction(spark, scratch, monkeypatch):
    import os

    from reportlens.snapshots import Snapshots

    base, out = os.path.join(scratch, "tables"), os.path.join(scratch, "upsert")
    first = [version(i, i) for i in range(1, 9)] + [version(4, 9, "Media Article")]
    later = [version(2, 10, year="1980"), version(30, 11)]
    arrivals = Snapshots(spark, f"{out}/arrivals", RAW_SCHEMA)
    found = lambda df: sorted(map(tuple, df.collect()))
    for rows in (first, later):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/sighting_reports.parquet")
        merged = found(upsert_clean_reports(spark, base, output=out, n_batches=3))
        assert merged == found(upsert_clean_reports(spark, base))
        versions = found(vs.latest_versions(arrivals.every()))
        with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
            stopped.setattr(Snapshots, "_record", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
            arrivals.compact(vs.latest_versions)
        assert found(vs.latest_versions(arrivals.every())) == versions
        assert found(compact_clean_reports(spark, base, output=out)) == merged
        assert found(arrivals.every()) == versions
        assert len({os.path.dirname(f) for f in arrivals.every().inputFiles()}) == 1


def test_compaction_resolves_versions_once(spark, scratch):
    import os

    base, out = os.path.join(scratch, "tables"), os.path.join(scratch, "upsert")
    rows = [version(i % 5, i) for i in range(1, 20)]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{base}/sighting_reports.parquet")
    for _ in range(2):  # with new arrivals, and with none
        clean = compact_clean_reports(spark, base, output=out)
        plan = clean._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan and "Exchange" not in plan
        assert sorted((r.report_id, r.ingested_at.day) for r in clean.collect()) == [(i, 15 + i) for i in range(5)]


@pytest.mark.parametrize("job", [upsert_clean_reports, compact_clean_reports])
def test_merging_odd_rows(spark, scratch, job):
    undated = [version(8, None), version(9, None), version(9, None)]
    tables = {
        # Rows without an arrival time belong to no batch, unless no row has one.
        "some undated": ([version(None, 2), version(None, 4), version(5, 3), version(5, 3), *undated], [(None, 4), (5, 3)]),
        "all undated": (undated, [(8, None), (9, None)]),
        "one time": ([version(1, 6), version(2, 6), version(3, 6, None), version(4, 6, year=None)], [(1, 6), (2, 6), (4, 6)]),
        "empty": ([], []),
    }
    for name, (rows, expected) in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{scratch}/{name}/sighting_reports.parquet")
        found = [(r.report_id, r.ingested_at and r.ingested_at.day) for r in job(spark, f"{scratch}/{name}").collect()]
        assert sorted(found, key=str) == sorted(expected, key=str), name


def revision_rows():
    """Made-up versions: one hot report with many revisions, copies, nulls and single-version reports."""
    rows = []
    start = dt.datetime(2001, 1, 1)
    for i in range(300):
        year = None if i % 7 == 3 else str(1990 + i % 4)
        state = "Ohio" if i % 50 else "Ohio "
        rows.append((1, start + dt.timedelta(minutes=i), "Report", "Class A", year, "Fall", None, state, f"text {i // 3}"))
    rows.append(rows[10])  # an exact repeat of a version
    rows += [
        (2, start, "Report", "Class B", "1980", None, "May", "Utah", None),
        (2, start + dt.timedelta(days=1), "Media Article", None, None, None, None, None, None),
        (2, start + dt.timedelta(days=2), "Report", "Class B", "1980", None, "May", "Utah", None),
        (3, start, "Report", "Class C", "2001", "Winter", "March", "Iowa", "same"),
        (4, start, "Report", "Class A", "1977", "Spring", "April", "Iowa", "a"),
        (4, start, "Report", "Class A", "1977", "Spring", "April", "Iowa", "a"),
    ]
    return rows


def brute_force_revisions(rows):
    """Consecutive distinct versions per report, paired in plain Python."""
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], {})[r[1]] = r
    out = []
    for key, versions in by_key.items():
        seq = [versions[t] for t in sorted(versions)]
        for n, (before, now) in enumerate(zip(seq, seq[1:]), start=2):
            flags = tuple(a != b for a, b in zip(before[2:], now[2:]))
            out.append((key, n, before[1], now[1], *flags, sum(flags)))
    return sorted(out)


def test_consecutive_changes_match_brute_force_on_any_split(spark, scratch):
    import os

    fields = ["report_type", "report_class", "year", "season", "month", "state", "observed"]
    schema = "report_id bigint, ingested_at timestamp_ntz, " + ", ".join(f"{c} string" for c in fields)
    rows = revision_rows()
    df = spark.createDataFrame(rows, schema).dropDuplicates(["report_id", "ingested_at"])
    expected = brute_force_revisions(rows)
    for parts in (1, 3, 17, 64):
        path = os.path.join(scratch, f"split-{parts}")
        vs.range_split(df, parts).write.parquet(path)
        got = sorted(tuple(r) for r in vs.consecutive_changes(spark.read.parquet(path), fields).collect())
        assert got == expected, parts


def test_hot_report_spans_parts(spark, scratch):
    import os

    fields = ["report_type", "report_class", "year", "season", "month", "state", "observed"]
    schema = "report_id bigint, ingested_at timestamp_ntz, " + ", ".join(f"{c} string" for c in fields)
    df = spark.createDataFrame(revision_rows(), schema).dropDuplicates(["report_id", "ingested_at"])
    path = os.path.join(scratch, "split")
    vs.range_split(df, 16).write.parquet(path)
    parts = spark.read.parquet(path).where("report_id = 1").select("_part").distinct().count()
    assert parts > 4


def test_consecutive_changes_of_an_empty_table(spark, scratch):
    import os

    fields = ["report_type", "observed"]
    df = spark.createDataFrame([], "report_id bigint, ingested_at timestamp_ntz, report_type string, observed string")
    path = os.path.join(scratch, "empty")
    ranged = vs.range_split(df, 8)
    ranged.write.parquet(path)
    out = vs.consecutive_changes(spark.read.schema(ranged.schema).parquet(path), fields)
    assert out.collect() == []
    assert out.columns == [
        "report_id", "version", "previous_ingested_at", "ingested_at", "report_type_changed", "observed_changed", "n_fields_changed"
    ]


def test_rerun_batch_writes_a_new_attempt_and_removes_nothing(spark, scratch):
    import os

    from reportlens.snapshots import Snapshots

    snaps = Snapshots(spark, os.path.join(scratch, "snaps"), spark.createDataFrame([], "k long").schema)
    assert snaps.committed() is None and snaps.final().count() == 0
    snaps.commit(0, spark.createDataFrame([(1,)], "k long"))
    snaps.commit(0, spark.createDataFrame([(1,)], "k long"))  # the same batch run again
    snaps.commit(1, spark.createDataFrame([(1,), (2,)], "k long"))
    attempts = os.listdir(os.path.join(scratch, "snaps", "batch_id=0"))
    assert len([a for a in attempts if a.startswith("attempt=")]) == 2
    assert snaps.committed() == 1 and snaps.committed(before=1) == 0
    assert sorted(r.k for r in snaps.final().collect()) == [1, 2]
    assert [r.k for r in snaps.read(0).collect()] == [1]


_version_rows = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 1, 2, 3, 4]),  # key 1 holds most versions
        st.integers(0, 40),  # minutes after a fixed start; equal keys and minutes are copies
        st.sampled_from(["Class A", "Class B", None]),
        st.sampled_from(["1999", "1999.0", None]),
    ),
    min_size=0,
    max_size=80,
)


@settings(max_examples=12, deadline=None)
@given(_version_rows, st.integers(1, 24))
def test_consecutive_changes_property(spark, tmp_path_factory, drawn, parts):
    start = dt.datetime(2003, 5, 1)
    seen = {}
    for key, minute, cls, year in drawn:
        seen.setdefault((key, minute), (key, start + dt.timedelta(minutes=minute), cls, year))
    rows = list(seen.values())
    fields = ["report_class", "year"]
    df = spark.createDataFrame(rows, "report_id bigint, ingested_at timestamp_ntz, report_class string, year string")
    path = str(tmp_path_factory.mktemp("split") / "ranged")
    ranged = vs.range_split(df, parts)
    ranged.write.parquet(path)
    got = sorted(tuple(r) for r in vs.consecutive_changes(spark.read.schema(ranged.schema).parquet(path), fields).collect())
    assert got == brute_force_revisions(rows)
