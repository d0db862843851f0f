"""Compression scores on made-up good and bad texts held out from learning."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reportlens.llm import compression_classifier as classifier


def _documents(count, seed):
    """Made-up texts: good ones of common syllables, bad ones in capitals with symbols."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(draw.choices(["an", "the", "or", "ing", "st"], k=draw.randint(1, 4))) for _ in range(draw.randint(15, 300))]
        good = draw.random() < 0.7
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper(), good))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = _documents(600, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, hidden boolean")
    labels = docs.filter("doc_id % 3 > 0").selectExpr("doc_id", "hidden good")
    found = classifier.score_quality(docs, labels, ["doc_id", "hidden"]).filter("row.doc_id % 3 = 0").collect()
    right = [(r["score"] >= 0.5) == r["row"]["hidden"] for r in found]
    assert len(right) == 200 and np.mean(right) > 0.97


def test_scores_become_probabilities():
    draw = np.random.default_rng(2)
    x = draw.normal(0, 0.05, 20_000)
    good = draw.random(len(x)) < 1 / (1 + np.exp(-(40 * x + 0.5)))
    assert classifier.fit_curve(x, good) == pytest.approx((40, 0.5), rel=0.1)
    slope, offset = classifier.fit_curve(np.array([-0.1, 0.1]), np.array([False, True]))
    assert slope > 0 and np.isfinite([slope, offset]).all()


def test_odd_documents_and_labels(spark, odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "if(doc_id % 5 = 0, null, doc_id % 2 = 0) good")
    found = classifier.score_quality(odd_docs, labels).collect()
    assert len(found) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in found)
    empty = {r["score"] for r in found if not (r["row"]["text"] or "")}
    assert len(empty) == 1
    assert {r["score"] for r in classifier.score_quality(odd_docs, labels.limit(0)).collect()} == {0.5}
    assert classifier.score_quality(no_docs, labels).count() == 0


def test_reruns_agree(spark, odd_docs):
    labels = odd_docs.selectExpr("doc_id", "length(text) > 200 good")
    first, second = (
        sorted((str(r["row"]["doc_id"]), r["score"]) for r in classifier.score_quality(docs, labels).collect())
        for docs in (odd_docs, odd_docs.repartition(7))
    )
    assert first == second
