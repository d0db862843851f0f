"""The class language model: exact base scores, sound probabilities, held-out gain."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from reportlens.llm import class_lm


def _sentences():
    """Made-up texts in which nouns follow articles, in two languages that never mix."""
    draw = random.Random(6)
    rows = []
    for i in range(600):
        tongue = "ab"[i % 2]
        words = [f"{tongue}{kind}{draw.randrange(60)}{tongue}" for _ in range(draw.randint(2, 40)) for kind in ("the", "dog", "runs")]
        rows.append((i, " ".join(words).upper() if i % 5 == 0 else "\n".join(words)))
    return [*rows, (600, None), (601, ""), (602, "never\u00a0seen É"), (None, "no id"), (603, "again"), (603, "again")]


def test_scores_beat_word_counts_on_held_out_texts(spark, scratch, monkeypatch):
    monkeypatch.setattr(class_lm, "FREQUENT", 300)
    rows = _sentences()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = class_lm.held_out(F.col("doc_id"))
    model, words = class_lm.train(docs.filter(~out), scratch)
    found = class_lm.score(docs, model, words, scratch).withColumn("out", class_lm.held_out(F.col("doc_id"))).collect()
    learnt = {r["doc_id"] for r in found if not r["out"]}
    counts = Counter(t for i, text in rows if i in learnt for t in class_lm.tokens(text))
    total = sum(counts.values())
    assert (model.train_tokens, model.distinct_words) == (total, len(counts))
    expected = Counter()
    for i, text in rows:
        found_tokens = class_lm.tokens(text)
        base = sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found_tokens)
        expected[i, len(found_tokens), sum(counts[t] > 0 for t in found_tokens), round(base, 6)] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == expected
    new = [r for r in found if r["out"]]
    assert len(new) > 60 and sum(r["score"] for r in new) > 0.85 * sum(r["base_score"] for r in new)


def test_probabilities_add_up_to_one_after_every_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(class_lm, "CORE", 40)
    monkeypatch.setattr(class_lm, "FREQUENT", 100)
    docs = spark.createDataFrame(_sentences(), "doc_id long, text string")
    model, rare = class_lm.train(docs, scratch)
    words = [(n, c) for n, c in zip(model.counts, model.classes)] + [(r["n"], r["class"]) for r in rare.collect()]
    assert len(words) == model.distinct_words > len(model.index)
    assert sum(n for n, _ in words) == model.train_tokens
    total = 10**model.unseen
    for n, c in words:
        total += (n + 1) * 10 ** (model.transitions[:, c] - model.spread[c])
    assert total == pytest.approx(np.ones(class_lm.STATES))


def test_rare_words_join_the_class_of_words_in_the_same_places(spark, scratch, monkeypatch):
    """Made-up texts: each article is followed by its own nouns, most of them rare."""
    monkeypatch.setattr(class_lm, "CORE", 24)
    monkeypatch.setattr(class_lm, "CLASSES", 6)
    monkeypatch.setattr(class_lm, "STATES", 7)
    monkeypatch.setattr(class_lm, "FREQUENT", 60)
    draw = random.Random(3)
    noun = lambda kind: f"{kind}{min(int(draw.paretovariate(0.6)), 400)}x"
    texts = [" ".join(f"the{kind} {noun(kind)}" for kind in draw.choices("pqr", k=30)) for _ in range(400)]
    model, rare = class_lm.train(spark.createDataFrame([(t,) for t in texts], "text string"), scratch)
    found = {bytes(r["word"]): r["class"] for r in rare.collect()}
    assert len(found) > 300
    of_kind = {kind: {c for word, c in found.items() if word.startswith(kind)} for kind in (b"p", b"q", b"r")}
    assert all(len(classes) == 1 for classes in of_kind.values())
    assert len(set.union(*of_kind.values())) == 3
    held = {kind: {int(model.classes[i]) for word, i in model.index.items() if word.startswith(kind)} for kind in of_kind}
    assert all(of_kind[kind] <= held[kind] for kind in held)


def test_no_single_exchange_raises_the_likelihood():
    draw = np.random.default_rng(1)
    pairs = draw.poisson(draw.gamma(0.3, 20, (30, 30))).astype(float)
    found = class_lm.cluster(pairs, classes=5, passes=50)

    def likelihood(classes):
        member = np.eye(5)[classes]
        table = member.T @ pairs @ member
        weight = lambda n: (n * np.log(np.maximum(n, 1))).sum()
        return weight(table) - weight(table.sum(axis=0)) - weight(table.sum(axis=1))

    for unit in range(30):
        for other in range(5):
            moved = found.copy()
            moved[unit] = other
            assert likelihood(moved) <= likelihood(found) + 1e-5


def test_no_documents(spark, no_docs, scratch):
    model, words = class_lm.train(no_docs, scratch)
    assert class_lm.score(no_docs, model, words, scratch).count() == 0
