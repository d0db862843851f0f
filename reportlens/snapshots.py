"""Committed snapshots of a small or incrementally merged table, as Parquet folders.

A job that replaces a table batch after batch (a merged current-versions
table, a running aggregate) writes each batch's result to a new folder
``<root>/batch_id=<n>/attempt=<stamp>-<id>`` and only then appends ``n`` and
that folder to a commit log.  Readers take the newest committed batch, so
they never see a half-written table; a batch that is re-run after a failure
writes a fresh attempt folder and commits again, which changes nothing for
readers because merges are idempotent.  Nothing is ever overwritten or
removed: an abandoned attempt stays where it was written.  Batches written in
one pass share an attempt: ``<root>/attempt=<stamp>-<id>/batch_id=<n>``.

Tables that batches only add to gather many small folders.  ``compact`` writes
their rows to one folder and records it as the stand-in for all batches up to
then, which readers follow from that record on.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT = "batch_id long, path string, compacted boolean"


class Snapshots:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _attempt(self) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"attempt={stamp}-{uuid.uuid4().hex[:12]}"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT).json(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def committed(self, before: int | None = None) -> int | None:
        """Newest committed batch id (below ``before`` when given), or None."""
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("batch_id") < F.lit(before))
        return log.agg(F.max("batch_id")).first()[0]

    def read(self, batch_id: int) -> DataFrame:
        """The committed snapshot of ``batch_id`` (its latest committed attempt)."""
        log = self._log()
        own = (F.col("batch_id") == F.lit(batch_id)) & ~F.coalesce("compacted", F.lit(False))
        path = None if log is None else log.where(own).agg(F.max("path")).first()[0]
        if path is None:
            raise ValueError(f"batch {batch_id} is not committed below {self.root}")
        return self.spark.read.schema(self.schema).parquet(path)

    def latest(self, before: int | None = None) -> DataFrame | None:
        batch_id = self.committed(before)
        return None if batch_id is None else self.read(batch_id)

    def every(self, last: int | None = None) -> DataFrame:
        """The rows of all committed batches together (up to ``last`` when given), for tables that batches only add to."""
        log = self._log()
        if log is not None and last is not None:
            log = log.where(F.col("batch_id") <= F.lit(last))
        whole = F.coalesce("compacted", F.lit(False)).alias("compacted")
        newest = [] if log is None else log.groupBy("batch_id", whole).agg(F.max("path").alias("path")).collect()
        upto = max((r["batch_id"] for r in newest if r["compacted"]), default=None)
        paths = [
            r["path"]
            for r in newest
            if upto is None or r["batch_id"] > upto or (r["batch_id"] == upto and r["compacted"])
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, batch_id: int, df: DataFrame, compacted: bool) -> DataFrame:
        folder = f"{self.root}/batch_id={batch_id}/{self._attempt()}"
        df.write.mode("errorifexists").parquet(folder)
        self._record([(batch_id, folder, compacted)])
        return self.spark.read.schema(self.schema).parquet(folder)

    def _record(self, commits: list[tuple[int, str, bool]]) -> None:
        """Append the commits to the log in one file, so that readers see all of them or none."""
        record = self.spark.createDataFrame(commits, COMMIT)
        record.coalesce(1).write.mode("append").json(f"{self.root}/_commits")

    def commit(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as batch ``batch_id``, record the commit, and return the snapshot read back."""
        return self._write(batch_id, df, compacted=False)

    def commit_each(self, batch_ids: Collection[int], df: DataFrame) -> None:
        """Write the batches that the column ``batch_id`` of ``df`` names in one pass, and record all ``batch_ids`` together."""
        folder = f"{self.root}/{self._attempt()}"
        df.write.mode("errorifexists").partitionBy("batch_id").parquet(folder)
        written = {file.split("/")[-2] for file in self.spark.read.schema(self.schema).parquet(folder).inputFiles()}
        paths = {batch_id: f"{folder}/batch_id={batch_id}" for batch_id in batch_ids}
        for batch_id, path in paths.items():
            if f"batch_id={batch_id}" not in written:  # no rows, so no folder yet
                self.spark.createDataFrame([], self.schema).write.parquet(path)
        self._record([(batch_id, path, False) for batch_id, path in paths.items()])

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Let one folder with the merged rows of all committed batches stand in for them, and return these rows.

        Readers of ``every`` switch over with the one record written at the end;
        stopped before it, a compaction changes nothing and can be run again.
        Batches committed meanwhile stay as they are.  ``merge`` may drop only
        rows that readers drop as well, such as superseded versions.
        """
        last = self.committed()
        if last is None:
            return self.every()
        return self._write(last, merge(self.every(last)).select(*self.schema.names), compacted=True)

    def final(self) -> DataFrame:
        """The newest committed snapshot, or an empty table with the schema."""
        latest = self.latest()
        return latest if latest is not None else self.spark.createDataFrame([], self.schema)
