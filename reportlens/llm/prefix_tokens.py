"""Token counts of every prefix of a text.

How many tokens the first k characters take, or where a text must end to stay
within a budget, are then questions to an array, not to a tokenizer.

The counts come from dynamic programming over prefixes: the encoding of a
prefix ends in the one token that can stand behind the encoding of what comes
before it, so its count is one more than that shorter prefix's.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from reportlens.llm.bpe import PATTERN, ChunkCache, kept_by_worker, merge

ROWS_A_BATCH = 500


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Bytes that are printable in Latin-1 stand for themselves, the others in
    turn for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_merges(path: str) -> tuple[dict[tuple[bytes, bytes], int], list[str]]:
    """The ranked merges of a byte-level ``tokenizer.json``, and its added tokens."""
    letters, file = _byte_letters(), json.loads(Path(path).read_text(encoding="utf-8"))
    pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    to_bytes = lambda token: bytes(map(letters.__getitem__, token))
    ranks = {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
    return ranks, [token["content"] for token in file["added_tokens"]]


def standing(merges: dict[tuple[bytes, bytes], int]) -> frozenset[bytes]:
    """The tokens that stay whole when their own bytes are encoded."""
    rank = lambda a, b: merges.get((a, b))
    return frozenset(bytes([byte]) for byte in range(256)) | {
        a + b for a, b in merges if merge(a + b, rank) == [a + b]
    }


class PrefixCounter:
    """Counts the tokens of all prefixes of a text."""

    def __init__(
        self, merges: dict[tuple[bytes, bytes], int], tokens: frozenset[bytes], added: list[str]
    ):
        self.rank = lambda a, b: merges.get((a, b))
        self.tokens, self.longest = tokens, max(map(len, tokens))
        self.added = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        self.by_bytes = lru_cache(1_000)(self._by_bytes)
        self.fits = lru_cache(400_000)(self._fits)
        self.latest: tuple[bytes, list[int], list[bytes]] = b"", [0], [b""]

    def _fits(self, before: bytes, token: bytes) -> bool:
        return merge(before + token, self.rank) == [before, token]

    def _ending(self, piece: bytes, end: int, last: list[bytes]) -> tuple[int, bytes]:
        """Where the token starts that ends the first ``end`` bytes, and the token."""
        for start in range(max(end - self.longest, 0), end):
            token = piece[start:end]
            if token in self.tokens and (not start or self.fits(last[start], token)):
                return start, token
        raise ValueError(f"no token ends {piece[:end]!r}")

    def _by_bytes(self, piece: bytes) -> list[int]:
        """Token counts of a piece up to each of its bytes.

        What the piece counted before begins with, too, is not counted again.
        """
        before, counts, last = self.latest
        shared = 0
        for one, other in zip(piece, before):
            if one != other:
                break
            shared += 1
        counts, last = counts[: shared + 1], last[: shared + 1]
        tokens, fits = self.tokens, self.fits
        for end in range(shared + 1, len(piece) + 1):
            # Only one token can end here; most often the latest one grows, or a new one starts.
            start = end - 1 - len(last[-1])
            token = piece[start:end]
            if token not in tokens or (start and not fits(last[start], token)):
                start, token = end - 1, piece[end - 1 : end]
                if not fits(last[start], token):
                    start, token = self._ending(piece, end, last)
            counts.append(counts[start] + 1)
            last.append(token)
        self.latest = piece, counts, last
        return counts

    def _by_characters(self, piece: str) -> list[int]:
        """Token counts of a piece up to each of its characters, from the first on."""
        counts = self.by_bytes(piece.encode())
        if len(counts) == len(piece) + 1:
            return counts[1:]
        return [counts[end] for end in accumulate(len(c.encode()) for c in piece)]

    def _whole(self, text: str) -> int:
        return sum(self.by_bytes(piece.encode())[-1] for piece in PATTERN.findall(text))

    def counts(self, text: str) -> list[int]:
        """The token count of ``text`` up to each of its characters.

        Where a text ends decides how its last pieces are split: white space
        stays together at an end, an apostrophe's short form or an added token
        cut in two is ordinary text.
        """
        found: list[int] = []
        total = 0
        for part in self.added.split(text) if self.added else [text]:
            if self.added and self.added.fullmatch(part):
                found += [start + self._whole(tail + part[:k]) for k in range(1, len(part))]
                total += 1
                found.append(total)
                start, tail = total, ""
                continue
            start, tail = total, ""
            for piece in PATTERN.findall(part):
                own = self._by_characters(piece)
                if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():
                    own = [*(self._whole(piece[:k]) for k in range(1, len(piece))), own[-1]]
                counted = [total + n for n in own]
                if tail.isspace() and piece[0].isspace():
                    counted[0] = start + self._whole(tail + piece[0])
                found += counted
                start, tail, total = total, piece, total + own[-1]
        return found

    def changes(self, text: str) -> bytes:
        """By how much each character changes the count, as signed bytes.

        No token has more than 128 bytes, so no change is larger.
        """
        counts = self.counts(text)
        return bytes([(after - before) & 255 for before, after in zip([0, *counts], counts)])


def count_prefixes(docs: DataFrame, tokenizer_file: str, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``carry`` and ``prefix_counts``: tokens up to each character of the whole text.

    Counts are those of the byte-level ``tokenizer.json`` given, without added
    begin or end tokens; special strings inside a text count as one token.  A
    null or empty text has an empty array.
    """
    merges, added = read_merges(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast((merges, standing(merges), added))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = kept_by_worker(
            tokenizer_file, lambda: ChunkCache(PrefixCounter(*shared.value).changes)
        )
        for batch in batches:
            found = cache.joined_all(text.as_py() or "" for text in batch["text"])
            for start in range(0, batch.num_rows, ROWS_A_BATCH):
                rows = batch.slice(start, ROWS_A_BATCH)
                changes = islice(found, rows.num_rows)
                counts = [np.cumsum(np.frombuffer(c, np.int8), dtype=np.int32) for c in changes]
                columns = [*(rows[name] for name in carry), pa.array(counts, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, [*carry, "prefix_counts"])

    kept = docs.select(*carry)
    schema = StructType([*kept.schema.fields, StructField("prefix_counts", ArrayType(IntegerType()))])
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(counted, schema)


def tokens_until(counts: Column, characters: Column) -> Column:
    """How many tokens the first ``characters`` of the text take."""
    upto = F.least(characters, F.size(counts))
    return F.coalesce(F.get(counts, upto - 1), F.lit(0)).cast("long")


def longest_prefix(counts: Column, budget: int) -> Column:
    """How many characters can be kept so that the text takes at most ``budget`` tokens."""
    kept = F.filter(F.sequence(F.lit(1), F.size(counts)), lambda k: F.get(counts, k - 1) <= budget)
    return F.when(F.size(counts) > 0, F.coalesce(F.try_element_at(kept, F.lit(-1)), F.lit(0))).otherwise(0)


def document_budgets(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None, budget: int = 512
) -> DataFrame:
    """Token counts of all ``documents``, and where those over the budget of 512 must be cut."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "text", n_bytes.alias("n_bytes"))
    counts = F.col("prefix_counts")
    n_tokens = tokens_until(counts, F.size(counts))
    return count_prefixes(sized, file, ("doc_id", "n_bytes")).select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_limit"),
        F.when(n_tokens > budget, longest_prefix(counts, budget)).alias("cut_at"),
    )
