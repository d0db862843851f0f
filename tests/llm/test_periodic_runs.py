"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

from reportlens.llm import periodic_runs


def _by_all_periods(words):
    found = set()
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run = words[i : j + p]
            shorter = any(run[q:] == run[:-q] for q in range(1, p))
            if len(run) >= max(24, 3 * p) and not shorter:
                found.add((i, len(run), p))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(draw):
    """Made-up words, few distinct ones, with some stretches repeated up to eight times."""
    words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 5, 50])) for _ in range(draw.randint(0, 120))]
    for _ in range(draw.randint(0, 3)):
        if words:
            at = draw.randrange(len(words))
            words[at:at] = words[at : at + draw.randint(1, 12)] * draw.randint(2, 8)
    return words


def test_runs_equal_those_of_all_periods():
    draw = random.Random(4)
    texts = [_repetitive(draw) for _ in range(400)]
    found = [[tuple(run) for run in runs.tolist()] for runs in periodic_runs.find_runs(texts)]
    assert found == [_by_all_periods(words) for words in texts]
    assert sum(map(len, found)) > 200


def test_collapsed_texts(spark):
    texts = ["a b c " * 8 + "d", "say " * 24, "say " * 23, "x", "", None, "\x1c  ", "\n".join("p q" for _ in range(12))]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs long")
    rows = {r["row"]["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert [rows[i]["collapsed"] for i in range(8)] == [
        "a b c d", "say", " ".join(["say"] * 23), "x", "", "", "\x1c  ", "p q"
    ]
    assert [tuple(r) for r in rows[0]["runs"]] == [(0, 24, 3)] and rows[0]["row"]["runs"] == 0
    assert [rows[i]["n_words"] for i in range(8)] == [25, 24, 23, 1, 0, 0, 2, 24]


def test_report_of_odd_documents(spark, odd_docs, no_docs):
    found = periodic_runs.run_report(odd_docs)
    assert found.count() == odd_docs.count()
    assert found.filter("n_runs > 0").count() == found.filter("start is not null").count() >= 3
    assert periodic_runs.run_report(no_docs).count() == 0


def test_most_periods_then_earliest(spark):
    text = "a b " * 12 + "x " + "c d " * 12 + "y " + "e f g h " * 13
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = periodic_runs.run_report(docs).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 102 - 52, 52, 4, 13000)
