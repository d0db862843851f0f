"""Quality rules decided per document and per host.

Every document is held against plain text rules.  Failures are summed per host
(the document's ``source``), each host's failure rate is shrunk towards the
rate of all hosts with an empirical beta prior, and documents of hosts whose
shrunk rate is too high are rejected as well.  A host with few documents is
thus not condemned for one bad page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.llm.text import packed, words
from reportlens.session import run_dir, write_table

WINDOW = 8
WORD = r"[^\x20\x09-\x0D]"
OTHER_THAN_SYMBOLS = r"[^#*$%&|<>]+"


def _counts(docs: DataFrame, carry: list[str] | None) -> DataFrame:
    """Rows packed in ``row`` with ``host`` and the text counts of each document.

    Repeated words are those inside 8-word windows that occur twice or more in
    the text.  Windows are compared by a 64-bit hash of their words, within one
    document only; texts without a repeated window skip the positional part.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = packed(
        docs, carry, text=F.col("text"), host=F.col("source"), words=words(F.col("text"))
    )
    hashed = split.withColumn(
        "windows",
        F.when(
            F.size("words") > WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.size("words") - WINDOW + 1),
                lambda i: F.xxhash64(F.slice("words", i, WINDOW)),
            ),
        ),
    ).withColumn("lines", lines)
    ordered = hashed.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def repeated(entry: Column, i: Column) -> Column:
        before, after = F.get("ordered", i - 1), F.get("ordered", i + 1)
        return F.coalesce(before["h"] == entry["h"], F.lit(False)) | F.coalesce(
            after["h"] == entry["h"], F.lit(False)
        )

    starts = F.sort_array(F.transform(F.filter("ordered", repeated), lambda entry: entry["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, start: F.struct(
            (seen["n"] + start + WINDOW - F.greatest(start, seen["end"])).alias("n"),
            (start + WINDOW).alias("end"),
        ),
        lambda seen: seen["n"],
    )
    return ordered.select(
        "row",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, OTHER_THAN_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _judged(counts: DataFrame) -> DataFrame:
    """Adds ``base_failed`` (too short or repetitive) and ``failed`` (any rule).

    The further rules, symbols for more than a tenth of the words and repeated
    lines for more than three tenths of the lines, count against the host only.
    """
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    further = (10 * F.col("n_symbols") > F.col("n_words")) | (
        10 * F.col("n_dup_lines") > 3 * F.col("n_lines")
    )
    return counts.withColumn("base_failed", base).withColumn("failed", base | further)


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate under a beta prior.

    The prior's mean and strength are the moments of the hosts' own rates.
    Hosts that all have one rate give a prior as strong as a mean host.
    Documents without a host belong to none.
    """
    hosts = (
        judged.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg("n_docs").alias("size")
    ).first()
    mean, variance, size = moments["mean"] or 0.0, moments["variance"] or 0.0, moments["size"] or 1.0
    strength = max(mean * (1 - mean) / variance - 1, 1.0) if variance > 0 else size
    return hosts.withColumn(
        "failure_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    )


def judge_documents(
    docs: DataFrame, carry: list[str] | None = None, max_failure_rate: float = 0.5
) -> DataFrame:
    """Documents packed in ``row`` with their counts, ``base_failed`` and ``kept``.

    ``row`` holds the columns named in ``carry``, or all.

    ``kept`` is false for documents that fail a base rule and for all documents
    of hosts with a shrunk failure rate above ``max_failure_rate``.  Null and
    empty texts have no words and fail; documents without a source are judged
    alone; repeated rows each get the same verdict.

    The counted rows are written once, so the texts are scanned a single time;
    the rejected hosts are written too, which lets the planner choose the join
    by their real size.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "host_rules")
    judged = write_table(_judged(_counts(docs, carry)), f"{folder}/judged")
    rejected = write_table(
        host_rates(judged).filter(F.col("failure_rate") > max_failure_rate).select(
            F.col("host").alias("rejected_host")
        ),
        f"{folder}/rejected_hosts",
    )
    joined = judged.join(rejected, F.col("host") == F.col("rejected_host"), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("rejected_host").isNull()).drop(
        "rejected_host"
    )


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judge_documents(docs).filter("kept").select("row.*")


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the quality verdict of every document in ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge_documents(docs, carry=["doc_id"]).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
