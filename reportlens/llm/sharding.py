"""Shuffled training shards written by a two-pass external shuffle.

The first pass scatters records over memory-sized buckets by a seeded hash; the
second loads one bucket at a time, puts it in Fisher-Yates order and writes it.
The order within a shard is then a uniform one, though no task ever holds more
than a bucket.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportlens.llm.text import packed
from reportlens.session import run_dir, write_table

BUCKET_BYTES = 32 << 20
RECORD_BYTES = 16


def record_size(text: Column) -> Column:
    """Bytes a record takes: its UTF-8 text and a fixed 16 for the rest."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard among ``shards`` whose seeded hash with ``key`` is the highest.

    With one more shard, a record either stays where it is or moves to the new
    one, so growing a data set rewrites only what moves.
    """
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.struct(F.xxhash64(F.lit(seed), key, shard).alias("draw"), shard.alias("shard")),
    )
    return F.array_max(draws)["shard"]


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Writes ``docs`` to Parquet at ``path``, one folder per shard, and reads it back.

    Columns: ``row`` with the record, ``slot`` with its place in the shard from
    0 without gaps, and ``shard``.  ``doc_id`` and the shard count decide the
    shard; rows without an id share one.  Texts that are equal spread like any
    others.  Buckets are cut by a hash of the record, so only exact repeats of
    a whole row must share one, and a task holds one bucket at a time.  The same
    rows and seed give the same order, whatever the number of shuffle partitions.
    """
    total = docs.agg(F.sum(record_size(F.col("text")))).first()[0] or 0
    buckets = max(1, ceil(total / shards / bucket_bytes))
    key = F.col("doc_id")
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), key, F.col("text")), F.lit(buckets))
    placed = packed(docs, bucket=(shard_of(key, shards, seed) * buckets + bucket).cast("int"))
    shard = F.floor(F.col("bucket") / buckets).cast("int").alias("shard")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("bucket")
        .count()
        .select("bucket", shard, "count")
        .select("bucket", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    # Written, the table has a known size; Spark then joins it without moving the buckets once more.
    starts = write_table(starts, f"{run_dir(docs.sparkSession, 'shards')}/starts")
    # Spark draws the order from the seed and the partition's number, which here is the bucket's.
    order = F.shuffle(F.sort_array(F.collect_list("row")), F.lit(seed))
    by_bucket = placed.repartitionById(shards * buckets, F.col("bucket"))
    shuffled = by_bucket.groupBy("bucket").agg(order.alias("records"))
    records = (
        shuffled.join(starts, "bucket")
        .select("shard", "start", F.posexplode("records").alias("place", "row"))
        .select("row", (F.col("start") + F.col("place")).alias("slot"), "shard")
    )
    records.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(records.schema).parquet(path)


def shard_documents(spark: SparkSession, folder: str, shards: int = 40, seed: int = 7) -> DataFrame:
    """Shuffles ``documents`` into 40 shards and lists where each record was written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = write_shards(docs, f"{run_dir(spark, 'shards')}/records", shards, seed)
    text = F.col("row.text")
    return written.select(
        "row.doc_id",
        record_size(text).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("row.doc_id"), shards + 1, seed).alias("grown_shard"),
    )
