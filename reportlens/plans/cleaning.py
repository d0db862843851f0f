"""Cleaning jobs that produce tables: typed, clean and dated reports, current versions, quarantine, upserts.

Jobs that produce a table write it below the shared folder named by
``spark.checkpoint.dir`` (or to an explicit ``output`` path) and return the
table read back, so the caller's later actions start from the written files
rather than from the whole lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.functions import repair_year
from reportlens.operators import cleaning as cl
from reportlens.operators import versions as vs
from reportlens.plans.stages import Stages
from reportlens.session import run_dir, write_table
from reportlens.snapshots import Snapshots
from reportlens.sources.csv_reports import read_source_export
from reportlens.sources.tables import REPORTS, table_path


def typed_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows with eight columns dropped, the year repaired and the submission date parsed."""
    return Stages(spark, base_dir).typed()


def clean_reports(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The whole cleaning job: raw reports to the clean table, written and read back.

    Report rows only, unused columns dropped, year repaired, date parsed, and
    rows from the cutoff year on removed (unknown years stay).  No shuffle:
    the job is one scan, filter and projection per file split.
    """
    clean = Stages(spark, base_dir).clean()
    return write_table(clean, output or f"{run_dir(spark, 'clean_reports')}/clean")


def clean_export(spark: SparkSession, export: str, tables: str | None = None) -> DataFrame:
    """Load the source's own CSV export as ``sighting_reports`` into the folder ``tables``, and clean it.

    Any other job can then run over that folder.
    """
    folder = tables or run_dir(spark, "clean_export")
    write_table(read_source_export(spark, export), table_path(folder, REPORTS))
    return Stages(spark, folder).clean()


def dated_reports(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Clean reports with a known year, tagged with their decade, written and read back."""
    dated = Stages(spark, base_dir).dated()
    return write_table(dated, output or f"{run_dir(spark, 'dated_reports')}/dated")


def current_reports(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The latest delivered version of every report number (any type), written and read back."""
    current = vs.latest_versions(Stages(spark, base_dir).raw())
    return write_table(current, output or f"{run_dir(spark, 'current_reports')}/current")


def duplicate_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report numbers delivered more than once, with rows, distinct versions and arrival span."""
    return vs.repeated_keys(Stages(spark, base_dir).raw())


def quarantine_reports(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Non-media rows failing a cleaning check, with their reasons, written and read back."""
    st = Stages(spark, base_dir)
    rejected = cl.quarantine_reasons(st.raw(), st.preset.year_cutoff)
    return write_table(rejected, output or f"{run_dir(spark, 'quarantine_reports')}/quarantine")


def ingest_batches(raw: DataFrame, n_batches: int) -> list[tuple]:
    """Arrival-time bounds splitting ``raw`` into about ``n_batches`` consecutive batches.

    The bounds come from a sketch of ``ingested_at`` (one small aggregate), so
    batches hold similar row counts without sorting the table.
    """
    ps = [i / n_batches for i in range(1, n_batches)]
    row = raw.agg(F.percentile_approx("ingested_at", ps, 1000).alias("b")).first()
    inner = sorted(set(row["b"] or []))
    return list(zip([None] + inner, inner + [None]))


def _in_window(lo, hi):
    c = F.col("ingested_at")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c < F.lit(hi))
    return cond


def upsert_clean_reports(
    spark: SparkSession, base_dir: str, output: str | None = None, n_batches: int = 4, compact: bool = False
) -> DataFrame:
    """Keep the clean table current as report versions arrive in batches by ``ingested_at``.

    Each batch adds the newest version it has of every report to a committed
    table and rewrites nothing; the clean table is derived from the newest
    versions over all batches, so a report whose newest version no longer
    qualifies leaves it.  As the latest arrival always wins, neither the split
    into batches nor a repeated batch changes the result.

    All batches that wait are written in one pass over the reports and committed
    together; a run stopped before that is repeated from the last commit.

    A run on an existing ``output`` goes on from the latest arrival committed
    there, with what has been delivered since, and publishes a new clean table
    when there was any.

    With ``compact``, all merged batches are folded into one first, and the clean
    table comes from that, so the newest versions are resolved only once.
    """
    st = Stages(spark, base_dir)
    raw = st.raw()
    root = output or run_dir(spark, "upsert_clean_reports")
    arrivals = Snapshots(spark, f"{root}/arrivals", raw.schema)
    done = arrivals.committed()
    since = arrivals.every().agg(F.max("ingested_at")).first()[0]
    if since is not None:
        seen = arrivals.every().where(F.col("ingested_at") == F.lit(since)).select("report_id", "ingested_at")
        raw = raw.where(F.col("ingested_at") >= F.lit(since)).join(seen, ["report_id", "ingested_at"], "left_anti")
    if done is None or not raw.isEmpty():
        windows = dict(enumerate(ingest_batches(raw, n_batches), 0 if done is None else done + 1))
        batch = F.coalesce(*[F.when(_in_window(lo, hi), F.lit(i)) for i, (lo, hi) in windows.items()])
        pending = raw.select(*arrivals.schema.names, batch.alias("batch_id")).where(F.col("batch_id").isNotNull())
        arrivals.commit_each(windows, vs.latest_versions(pending, ["batch_id", "report_id"]))
    last = arrivals.committed()
    newest = arrivals.compact(vs.latest_versions) if compact else vs.latest_versions(arrivals.every())
    clean = cl.filter_cutoff_keep_null(cl.type_reports(newest), "year", st.preset.year_cutoff)
    published = Snapshots(spark, f"{root}/clean", clean.schema)
    if published.committed() != last:
        return published.commit(last, clean)
    return clean if compact else published.read(last)


def compact_clean_reports(
    spark: SparkSession, base_dir: str, output: str | None = None, n_batches: int = 4
) -> DataFrame:
    """Merge what has arrived, fold all merged batches into one, and read the clean table from that.

    The fold keeps each report's newest version, also one that fails the rules,
    so later merges go on as if nothing had been folded.  ``output`` is the
    folder of ``upsert_clean_reports``, which can be run on it before and after.
    """
    root = output or run_dir(spark, "compact_clean_reports")
    return upsert_clean_reports(spark, base_dir, root, n_batches, compact=True)


# Fields that earlier versions and follow-up forms can complete, in ascending order.
COMPLETED_FIELDS = ("month", "report_class", "season", "state", "year")


def backfilled_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current clean reports, with missing fields taken from earlier versions and follow-up forms.

    A class, year, season, month or state that the newest version of a report
    lacks comes from the newest other record that has it; at equal times a
    version goes before a form.  An unreadable year counts as missing.  The
    year cutoff applies after that.  ``filled_fields`` names what was filled.
    """
    st = Stages(spark, base_dir)
    versions = st.typed().select(
        "report_id", F.col("ingested_at").alias("known_at"), F.lit(True).alias("is_version"), *COMPLETED_FIELDS
    )
    forms = (
        st.tables.followups()
        .withColumn("year", repair_year(F.col("year"), st.preset.min_valid_year, st.preset.max_valid_year))
        .select("report_id", F.col("received_at").alias("known_at"), F.lit(False).alias("is_version"), *COMPLETED_FIELDS)
    )
    known = vs.newest_values(
        versions.unionByName(forms), list(COMPLETED_FIELDS), "report_id", ["known_at", "is_version"]
    ).select("report_id", *(F.col(field).alias(f"known_{field}") for field in COMPLETED_FIELDS))
    current = cl.type_reports(vs.latest_versions(st.raw()))
    filled = [
        F.when(F.col(field).isNull() & F.col(f"known_{field}").isNotNull(), F.lit(field)) for field in COMPLETED_FIELDS
    ]
    columns = [
        F.coalesce(name, f"known_{name}").alias(name) if name in COMPLETED_FIELDS else F.col(name)
        for name in current.columns
    ]
    completed = current.join(known, "report_id", "left").select(
        *columns, F.array_compact(F.array(*filled)).alias("filled_fields")
    )
    return cl.filter_cutoff_keep_null(completed, "year", st.preset.year_cutoff)


# Fields whose revisions ``report_revisions`` tracks: the typed fields the
# analyses read, and the witness narrative.
TRACKED_FIELDS = ("report_type", "report_class", "year", "season", "month", "state", "observed")


def report_revisions(
    spark: SparkSession, base_dir: str, output: str | None = None, partitions: int | None = None
) -> DataFrame:
    """For every report delivered in several versions: which tracked fields each version changed.

    One row per version after a report's first, with the arrival of the
    version before it and a flag per tracked field (as delivered, compared
    null-safely), to audit revisions before the current-version table
    replaces them.  Exact repeats are one version.  Narratives are compared
    by their SHA-256 digest, so only 32 bytes per version are shuffled.  The
    distinct versions are range-split on (report, arrival) and written below
    ``output`` (or the shared folder), so a report with millions of versions
    is paired across many tasks; see ``versions.consecutive_changes``.
    """
    raw = Stages(spark, base_dir).raw()
    cols = [F.unhex(F.sha2(F.col(c), 256)).alias(c) if c == "observed" else F.col(c) for c in TRACKED_FIELDS]
    versions = raw.select("report_id", "ingested_at", *cols).dropDuplicates(["report_id", "ingested_at"])
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = output or run_dir(spark, "report_revisions")
    ranged = write_table(vs.range_split(versions, n), f"{root}/versions")
    return vs.consecutive_changes(ranged, list(TRACKED_FIELDS))


def revision_field_counts(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Per tracked field: how many report versions changed it and how many reports it changed in.

    Built on ``report_revisions``; every tracked field has a row, zero when it
    never changed.  Reports are counted in two aggregation levels (per field
    and report, then per field), each with a map-side partial step, so a
    report revised millions of times costs one row per task.
    """
    revisions = report_revisions(spark, base_dir, output)
    flags = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(f"{c}_changed").alias("changed")) for c in TRACKED_FIELDS]
    )
    per_report = (
        revisions.select("report_id", F.inline(flags))
        .where(F.col("changed"))
        .groupBy("field", "report_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_field = per_report.groupBy("field").agg(
        F.sum("n").cast("bigint").alias("n_versions_changed"), F.count(F.lit(1)).alias("n_reports")
    )
    fields = spark.createDataFrame([(i, c) for i, c in enumerate(TRACKED_FIELDS, start=1)], "position int, field string")
    return fields.join(per_field, "field", "left").select(
        "position",
        "field",
        F.coalesce(F.col("n_versions_changed"), F.lit(0)).alias("n_versions_changed"),
        F.coalesce(F.col("n_reports"), F.lit(0)).alias("n_reports"),
    )


FORM_FIELDS = ("month", "report_class", "season", "state", "year")


def followup_answers(
    spark: SparkSession, base_dir: str, output: str | None = None, partitions: int | None = None
) -> DataFrame:
    """For every follow-up form, which gaps it closes and which values it contradicts in the version it answered.

    A form answers the newest version of its report, of any type, that had
    arrived when the form was received; without one both lists are empty.  Years
    are repaired before they are compared, other fields taken as written.
    """
    st = Stages(spark, base_dir)
    year = repair_year(F.col("year"), st.preset.min_valid_year, st.preset.max_valid_year)
    forms = st.tables.followups().select("report_id", "received_at", *FORM_FIELDS).withColumn("year", year)
    versions = st.raw().select("report_id", "ingested_at", *FORM_FIELDS).withColumn("year", year)
    answered = vs.versions_as_of(
        forms.dropDuplicates(["report_id", "received_at"]),
        versions,
        "received_at",
        partitions or int(spark.conf.get("spark.sql.shuffle.partitions")),
        output or run_dir(spark, "followup_answers"),
    )

    def fields(test: Callable[[Column, Column], Column]) -> Column:
        told = F.col("version").isNotNull()
        return F.array_compact(
            F.array(*[F.when(told & test(F.col(f"version.{c}"), F.col(c)), F.lit(c)) for c in FORM_FIELDS])
        )

    return answered.select(
        "report_id",
        "received_at",
        F.col("version.ingested_at").alias("version_ingested_at"),
        fields(lambda old, new: old.isNull() & new.isNotNull()).alias("filled_fields"),
        fields(lambda old, new: old != new).alias("changed_fields"),
    )
