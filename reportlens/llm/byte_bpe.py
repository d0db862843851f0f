"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the vocabulary's split pattern; each distinct piece starts as
its single bytes, and the ranked merges are applied to it until none fits.
Decoding concatenates the bytes of the tokens.  Ids are packed as unsigned
32-bit integers, little end first.

The rank map is read from a file the driver can open and is broadcast; a
vocabulary's size does not depend on the texts.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from pathlib import Path
from struct import pack
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from reportlens.llm.bpe import PATTERN, ChunkCache, FrequentChunks, kept_by_worker, merge

ROWS_A_BATCH = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ranks, which are also their ids."""
    lines = Path(path).read_bytes().splitlines()
    return {b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def encoder(ranks: dict[bytes, int]) -> ChunkCache:
    """Encodes texts to packed ids by ``ranks``."""

    @lru_cache(50_000)
    def ids(piece: bytes) -> list[int]:
        if piece in ranks:
            return [ranks[piece]]
        return [ranks[part] for part in merge(piece, lambda a, b: ranks.get(a + b))]

    def encode(text: str) -> bytes:
        found = [i for piece in PATTERN.findall(text) for i in ids(piece.encode())]
        return pack(f"<{len(found)}I", *found)

    return FrequentChunks(encode)


class OneProcess:
    """A table whose ``mapInArrow`` steps a task runs one after the other in a single Python process.

    Spark gives each step a process of its own, lets the next tasks take any of
    them and keeps them for a while when idle.  Each would come to hold an
    encoder's cache, beside the memory of the jobs that follow.  ``table`` is
    the table after all steps.
    """

    def __init__(self, source: DataFrame, steps: tuple[Callable, ...] = (), table: DataFrame | None = None):
        self.source, self.steps, self.table = source, steps, source if table is None else table
        self.sparkSession, self.drop = source.sparkSession, self.table.drop

    def mapInArrow(self, step: Callable[[Iterator], Iterator], schema: StructType) -> OneProcess:
        steps = (*self.steps, step)
        run = lambda batches: reduce(lambda found, each: each(found), steps, batches)
        return OneProcess(self.source, steps, self.source.mapInArrow(run, schema))


Table = TypeVar("Table", DataFrame, OneProcess)


def _with_bytes(
    docs: Table, source: str, into: str, convert: Callable[[], Callable[[Any], bytes]]
) -> Table:
    """``docs`` with the binary column ``into``, made from ``source`` by what ``convert`` returns in each task.

    Results leave a task after a few rows, so that long texts do not pile up.
    """
    kept = docs.drop(into)
    names = kept.columns

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = convert()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_A_BATCH):
                rows = batch.slice(start, ROWS_A_BATCH)
                made = pa.array([function(value) for value in rows[source].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*(rows[name] for name in names), made], [*names, into])

    return docs.mapInArrow(converted, StructType([*kept.schema.fields, StructField(into, BinaryType())]))


def encode_texts(docs: Table, ranks_file: str, text: str = "text", into: str = "token_ids") -> Table:
    """Adds the packed token ids of the column ``text``; a null text is encoded as an empty one.

    Special strings inside a text are ordinary text, and nothing is added or
    cut off.  An existing column named ``into`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def encode() -> Callable[[str | None], bytes]:
        cache = kept_by_worker(ranks_file, lambda: encoder(ranks.value))
        return lambda value: cache.joined(value) if value else b""

    return _with_bytes(docs, text, into, encode)


def decode_ids(docs: Table, ranks_file: str, ids: str = "token_ids", into: str = "decoded") -> Table:
    """Adds the bytes that the packed token ids in the column ``ids`` stand for."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def decode() -> Callable[[bytes | None], bytes]:
        tokens = {rank: token for token, rank in ranks.value.items()}
        return lambda packed: b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))

    return _with_bytes(docs, ids, into, decode)


def tokenised(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Per document its id, the number of tokens, and digests of the ids and of the text decoded from them."""
    file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = encode_texts(OneProcess(docs.select("doc_id", "text")), file)
    return decode_ids(ids, file).table.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every text of ``documents`` and decodes it again."""
    return tokenised(spark.read.parquet(f"{folder}/documents.parquet"))
