"""Encodings and prefix counts against the tokenizer libraries."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reportlens.llm import byte_bpe, prefix_tokens
from reportlens.llm.bpe import PATTERN, ChunkCache

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = [
    *("a", "the", "ing", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "'s", "'ll", "'", "1", "23", "½"),
    *("é", "日本", "!", "--", "<|endoftext|>", "<|end", "\x1c", "́", "_", "😀", "x'", "ⅷ", "​"),
]


def _texts(count: int = 1500) -> list[str]:
    """Made-up texts of pieces whose split depends on their neighbours."""
    draw = random.Random(2)
    return ["".join(draw.choices(PIECES, k=draw.randint(1, 10))) for _ in range(count)]


def test_encoding_equals_the_library_and_decodes_back(spark, odd_docs, no_docs):
    file = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    ranks = byte_bpe.read_ranks(file)
    library = tiktoken.Encoding("own", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    made_up = spark.createDataFrame([(i, t) for i, t in enumerate(_texts())], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(made_up)
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, file), file).collect()
    assert len(found) == docs.count()
    for row in found:
        text = row["text"] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
    assert byte_bpe.tokenised(no_docs).count() == 0
    short = byte_bpe.tokenised(made_up.limit(1)).first()
    assert short["decoded_sha256"] == sha256(made_up.first()["text"].encode()).hexdigest()


def test_encoding_and_decoding_share_a_python_process(odd_docs):
    found = byte_bpe.tokenised(odd_docs)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    texts = [row["text"] or "" for row in odd_docs.collect()]
    expected = sorted(sha256(text.encode()).hexdigest() for text in texts)
    assert sorted(row["decoded_sha256"] for row in found.collect()) == expected


def test_counts_hold_for_every_prefix(spark):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(_texts())], "doc_id long, text string")
    for row in prefix_tokens.count_prefixes(docs, f"{FOLDER}/byte_bpe_50k.json", ("text",)).collect():
        text = row["text"]
        assert row["prefix_counts"] == [count(text[:k]) for k in range(1, len(text) + 1)], text


def test_counts_answer_budgets(odd_docs, no_docs):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    counted = prefix_tokens.count_prefixes(odd_docs, f"{FOLDER}/byte_bpe_50k.json", ("text",))
    counts = F.col("prefix_counts")
    rows = counted.select(
        "text",
        prefix_tokens.tokens_until(counts, F.size(counts)).alias("all"),
        prefix_tokens.tokens_until(counts, F.lit(9)).alias("nine"),
        prefix_tokens.longest_prefix(counts, 20).alias("cut"),
    ).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        text, cut = row["text"] or "", row["cut"]
        assert (row["all"], row["nine"]) == (count(text), count(text[:9]))
        assert count(text[:cut]) <= 20
        assert all(count(text[:k]) > 20 for k in range(cut + 1, min(len(text), cut + 40)))
    assert prefix_tokens.count_prefixes(no_docs, f"{FOLDER}/byte_bpe_50k.json").count() == 0


def test_shared_beginnings_are_counted_once():
    merges, added = prefix_tokens.read_merges(f"{FOLDER}/byte_bpe_50k.json")
    looked_up = []

    class Tokens(frozenset):
        def __contains__(self, token):
            looked_up.append(token)
            return super().__contains__(token)

    counter = prefix_tokens.PrefixCounter(merges, Tokens(prefix_tokens.standing(merges)), added)
    word = "counterrevolutionaries" * 3
    text = " ".join(["", *(word + end for end in "dbca"), word])
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    cache = ChunkCache(counter.changes)
    counter.changes(f" {word}")
    once = len(looked_up)
    (changes,) = cache.joined_all([text])
    assert len(looked_up) < 2 * once
    assert sum(np.frombuffer(changes, np.int8).tolist()) == len(library.encode(text).ids)


def test_full_caches_give_the_same_results():
    texts = _texts(300)
    encode = lambda text: text.encode() + b"|"
    assert list(ChunkCache(encode, 5).joined_all(texts)) == [ChunkCache(encode).joined(text) for text in texts]
