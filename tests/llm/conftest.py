"""Small documents for the corpus operators, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string"


def _texts(count: int) -> list[str]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    return [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(count)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, repeats, empty and long texts, and columns with clashing names."""
    texts = _texts(120)
    texts += [None, None, "", " \t\n", "one", "a b c d e f g h " * 40, "x\n\nx\nx \n y\n y", "#| $5 |<a>"]
    texts += [texts[3]] * 30 + ["\u00a0wide\u2003space \x1c fs\x0b vt", "word " * 30_000, " ".join(_texts(1)[0].split() * 60)]
    rows = [
        (i if i % 17 else None, text, "en", [None, "a", "a", "a", "b", "é"][i % 6], None, "r", "k")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows + rows[5:8], SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
