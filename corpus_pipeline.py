"""Prepares a corpus for training: quality, near copies, mix, tokens.

Each stage takes the documents its predecessor kept and returns those it keeps
with all their columns; the last returns the tokens.  Stages are written before
the next one starts, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportlens.llm import byte_bpe, curriculum, host_rules, near_dedup
from reportlens.session import run_dir, write_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules, and hosts that mostly do."""
    return host_rules.kept_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_dedup.one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reads each source as often as its weight asks for, in training order."""
    return curriculum.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the documents of the mix; the vocabulary lies in the folder TOKENIZER_DIR."""
    return byte_bpe.tokenised(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_copies),
    ("mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{written}/{number}")
    return docs
