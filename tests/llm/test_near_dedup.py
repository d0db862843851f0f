"""Near copies against all pairs compared in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reportlens.llm import near_dedup
from reportlens.llm.components import connected


def _weighted(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def _jaccard(a, b):
    x, y = _weighted(a), _weighted(b)
    return sum((x & y).values()) / sum((x | y).values())


def _near_copies():
    """Made-up texts, each with copies in which a few words differ, and one large group."""
    draw = random.Random(3)
    texts = []
    for i in range(80):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.randint(30, 400))]
        texts.append(" ".join(words))
        for _ in range(60 if i == 0 else draw.randint(0, 3)):
            changed = list(words)
            for _ in range(draw.randint(0, 1 + len(words) // 60)):
                changed[draw.randrange(len(words))] = "new"
            texts.append(" ".join(changed))
    return texts


def test_agreement_of_signatures_estimates_similarity():
    texts = _near_copies()[:30]
    for a, b in zip(texts, texts[1:]):
        x, y = (near_dedup.signature(near_dedup.shingles(t), 2000) for t in (a, b))
        assert near_dedup.similarity(a, b) == pytest.approx(_jaccard(a, b))
        assert np.mean(x == y) == pytest.approx(_jaccard(a, b), abs=0.05)


def _half_similar_family():
    """Made-up copies of one text, most too far from it to be similar, some with a closer copy of their own."""
    draw = random.Random(8)
    original = [f"w{i}" for i in range(200)]
    texts = [" ".join(original)]
    for i in range(60):
        changed = list(original)
        for place in draw.sample(range(200), draw.choice([2, 9, 12, 15])):
            changed[place] = f"new{i}"
        texts.append(" ".join(changed))
        if i % 2:
            changed[draw.randrange(200)] = "other"
            texts.append(" ".join(changed))
    return texts


def _pairs_in_a_crowd():
    """Made-up copies of a missing text, none similar but three pairs, which share nothing that the others lack."""
    draw = random.Random(5)
    texts = []
    for i in range(300):
        places = draw.sample(range(5, 195, 5), 4)
        for copy in range(2 if i % 100 == 50 else 1):
            words = [f"w{k}" for k in range(200)]
            for place in places:
                words[place] = f"new{i}-{copy}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("made_up", [_near_copies, _half_similar_family, _pairs_in_a_crowd])
def test_groups_equal_those_of_all_pairs(spark, made_up):
    texts = made_up()
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if group[i] != group[j] and _jaccard(a, texts[j]) >= 0.8:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(set)
    for row in near_dedup.group_documents(docs).collect():
        found[bytes(row["group"])].add(row["row"]["doc_id"])
    expected = defaultdict(set)
    for i, g in enumerate(group):
        expected[g].add(i)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_one_of_each_group_stays(odd_docs, no_docs):
    kept = near_dedup.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r["text"] or "" for r in kept.collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) <= {r["text"] or "" for r in odd_docs.collect()} and len(texts) > 120
    assert near_dedup.one_of_each(no_docs).count() == 0


def test_chains_and_stars_are_one_group_each(spark, scratch):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 201)]
    roots = connected(spark.createDataFrame(pairs, "a long, b long"), scratch)
    found = {r["node"]: r["root"] for r in roots.collect()}
    assert found == {n: n // 100 * 100 for n in [*range(41), *range(100, 150), 200, 201]}
