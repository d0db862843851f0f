"""Report versions: the latest delivered version of each report, repeats, and merges of new batches.

A report number may arrive several times: exact repeats (same ``ingested_at``)
and later revisions.  The latest version is chosen with ``row_number`` over
report number ordered by arrival; Spark plans that filter as a window group
limit, which keeps one row per report in every task *before* the shuffle, so a
report delivered millions of times costs one row per task on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlens.session import write_table


def latest_versions(df: DataFrame, key: str | list[str] = "report_id", order: str = "ingested_at") -> DataFrame:
    """One row per ``key`` (a column or several): the row with the greatest ``order`` (rows tied on both are identical)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop("_version_rank")


def repeated_keys(df: DataFrame, key: str = "report_id", order: str = "ingested_at") -> DataFrame:
    """Keys delivered more than once: rows, distinct versions, first and last arrival.

    Two explicit aggregation levels, each with a map-side partial step: rows
    per (key, version) first, then versions per key.
    """
    per_version = df.groupBy(key, order).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = per_version.groupBy(key).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min(order).alias("first_ingested_at"),
        F.max(order).alias("last_ingested_at"),
    )
    return per_key.where(F.col("n_rows") > 1)


def range_split(versions: DataFrame, partitions: int, key: str = "report_id", order: str = "ingested_at") -> DataFrame:
    """``versions`` range-partitioned on (key, order) into ``partitions`` parts, each row tagged ``_part``.

    Range boundaries come from a sample of (key, order) pairs, so parts hold
    similar row counts however skewed the keys are: a report with a third of
    all versions spans many parts instead of filling one.  Part numbers follow
    the sort order, so part ``i`` holds only pairs below those of part ``i + 1``.
    The result must be written before use, so that every reader sees the same
    split.
    """
    return versions.repartitionByRange(partitions, key, order).withColumn("_part", F.spark_partition_id())


def consecutive_changes(
    ranged: DataFrame, fields: list[str], key: str = "report_id", order: str = "ingested_at"
) -> DataFrame:
    """Each version of a key next to the version before it, with a changed flag per field.

    ``ranged`` holds one row per (key, order), tagged by ``range_split`` and
    written.  Within a part, a window ordered by (key, order) finds the
    previous row; the first version of a key in a part takes its predecessor
    from the last row of the previous non-empty part, looked up in a table of
    one row per part.  Window groups are parts, never keys, so no task holds
    more than one part.  ``version`` numbers the versions of a key from 1;
    rows for first versions are not output.  Fields are compared null-safely.
    """
    part = Window.partitionBy("_part").orderBy(key, order)
    within_key = Window.partitionBy("_part", key).orderBy(order)
    row = F.struct(key, order, *fields)
    seq = ranged.select(
        "*", F.lag(row).over(part).alias("_prev"), F.row_number().over(within_key).alias("_rn")
    )
    # One row per non-empty part: its last version and how many versions of
    # that key the part holds (two partial aggregates over the written table,
    # no shuffle of its rows); then, per part, the same for the part before it
    # together with the running count of that key's versions up to there.
    last = ranged.groupBy("_part").agg(F.max(F.struct(key, order, *fields)).alias("_last"))
    last_key = last.select("_part", F.col(f"_last.{key}").alias(key))
    n_last = ranged.join(F.broadcast(last_key), ["_part", key]).groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = F.sum("_n").over(
        Window.partitionBy(F.col(f"_last.{key}")).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    )
    ordered = Window.orderBy("_part")
    bounds = last.join(n_last, "_part").withColumn("_upto", running).select(
        "_part", F.lag("_last").over(ordered).alias("_before"), F.lag("_upto").over(ordered).alias("_before_n")
    )
    # ``bounds`` holds one row per part; the rows are already partitioned by
    # part for the window, so the join moves only ``bounds`` (broadcast by
    # adaptive execution when its measured size is small).
    joined = seq.join(bounds, "_part")
    continues = F.coalesce(F.col(f"_before.{key}") == F.col(key), F.lit(False))
    in_part = F.col("_rn") > 1

    def previous(c: str):
        return F.when(in_part, F.col(f"_prev.{c}")).when(continues, F.col(f"_before.{c}"))

    flags = [(~previous(c).eqNullSafe(F.col(c))).alias(f"{c}_changed") for c in fields]
    out = joined.where(in_part | continues).select(
        key,
        (F.col("_rn") + F.when(continues, F.col("_before_n")).otherwise(F.lit(0))).cast("bigint").alias("version"),
        previous(order).alias(f"previous_{order}"),
        order,
        *flags,
    )
    n_changed = sum((F.col(f"{c}_changed").cast("int") for c in fields), F.lit(0))
    return out.withColumn("n_fields_changed", n_changed)


def newest_values(records: DataFrame, fields: list[str], key: str, order: list[str]) -> DataFrame:
    """Per ``key``, for each field on its own, the value of the newest record that has one.

    ``order`` names the columns by which records follow one another.  The
    aggregate keeps one candidate per key and field in every task before the
    shuffle, however many records a key has.
    """
    newest = [
        F.max(F.when(F.col(field).isNotNull(), F.struct(*order, field)))[field].alias(field) for field in fields
    ]
    return records.groupBy(key).agg(*newest)


def versions_as_of(
    moments: DataFrame,
    versions: DataFrame,
    at: str,
    partitions: int,
    folder: str,
    key: str = "report_id",
    order: str = "ingested_at",
) -> DataFrame:
    """Each row of ``moments`` with ``version``, the newest version of its ``key`` that had arrived by ``at``.

    ``version`` is a struct of the columns of ``versions``, null if none had
    arrived yet.  Both tables are sorted into one sequence and range-split, so a
    report with most of the rows spans many parts.  Within a part the newest
    version so far is carried along; a part begins with the newest one of the
    parts before it, from a table of one row per part written like the split
    rows below ``folder``.
    """
    arrived = versions.select(
        key, F.col(order).alias("_at"), F.lit(0).alias("_asks"), F.struct(*versions.columns).alias("version")
    )
    asked = moments.select(
        key, F.col(at).alias("_at"), F.lit(1).alias("_asks"), F.struct(*moments.columns).alias("moment")
    )
    sequence = arrived.unionByName(asked, allowMissingColumns=True)
    split = write_table(range_split(sequence, partitions, key, "_at"), f"{folder}/sequence")
    so_far = Window.partitionBy("_part").orderBy(key, "_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    newest = F.max(F.when(F.col("_asks") == 0, F.struct(key, "_at", "version")))["version"]
    parts = split.groupBy("_part").agg(newest.alias("_last"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = write_table(
        parts.select("_part", F.last("_last", ignorenulls=True).over(earlier).alias("_before")), f"{folder}/parts"
    )
    found = (
        split.withColumn("version", F.last("version", ignorenulls=True).over(so_far))
        .where("_asks = 1")
        .join(before, "_part")
        .withColumn("version", F.coalesce("version", "_before"))
    )
    own = F.when(F.col(f"version.{key}") == F.col(key), F.col("version"))
    return found.select("moment.*", own.alias("version"))
