"""Neighbours against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from reportlens.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, rank int"


def _vectors():
    """Clustered vectors of different lengths, with copies and unusable ones."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16)) * 3
    points = (centres[draw.integers(0, 12, 3000)] + draw.normal(size=(3000, 16))).astype(np.float32)
    points[500:560] = points[500]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, []]
    return points, rows + [(3000 + 20 * i, v, 0) for i, v in enumerate(odd)]


def test_exact_search_finds_all_neighbours_in_order(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 700)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 60)
    points, rows = _vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in vector_search.nearest(table.filter("vec_id % 20 = 0"), table).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    exact = points.astype(np.float64)
    assert sorted(found) == list(range(0, 3000, 20))
    for q, near in found.items():
        scores = (exact * exact[q]).sum(axis=1)
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:20]
        assert [v for v, _ in near] == [i for _, i in best]
        assert [s for _, s in near] == pytest.approx([-s for s, _ in best], rel=1e-14)


def test_ties_go_to_the_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 500)
    points = np.random.default_rng(2).integers(-1, 2, (2000, 12)).astype(np.float64)
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], SCHEMA)
    found = vector_search.nearest(table.filter("vec_id % 20 = 0"), table).collect()
    expected = set()
    for q in range(0, 2000, 20):
        best = sorted((-s, i) for i, s in enumerate((points @ points[q]).tolist()) if i != q)[:20]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1) if points[q].any()}
    assert {tuple(r) for r in found} == expected


@pytest.mark.parametrize(
    "vectors",
    [
        np.unique(np.random.default_rng(3).integers(-1, 2, (3000, 9)), axis=0).astype(float),
        np.eye(300),  # all at one distance: a single leaf, where nearly all scores tie
        np.random.default_rng(6).normal(size=(2000, 40)),
        np.random.default_rng(7).normal(size=(5, 3)),  # fewer than asked for
    ],
    ids=["many ties", "one leaf", "few ties", "few rows"],
)
def test_leaves_are_selected_from_without_sorting(monkeypatch, vectors):
    queries = vectors[:80]
    nearest = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :21]
    monkeypatch.delattr(np, "lexsort")
    found = vector_search.Search(vectors, queries, 21).found
    assert np.array_equal(np.sort(found), np.sort(nearest))


def test_relaxed_search_keeps_most_neighbours():
    points, _ = _vectors()
    vectors = np.unique(points.astype(np.float64), axis=0)
    exact, relaxed = (vector_search.Search(vectors, vectors[:200], 10, r).found for r in (1.0, 1.3))
    shared = sum(len(set(a) & set(b)) for a, b in zip(exact.tolist(), relaxed.tolist()))
    assert shared >= 0.9 * exact.size


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [1.0, 1.0], 0), (2, [1.0], 0)], SCHEMA)
    assert [tuple(r) for r in vector_search.nearest(few, few).orderBy("query_id").collect()] == [
        (0, 1, 1, 3.0),
        (1, 1, 0, 3.0),
    ]
    assert vector_search.nearest(few.limit(0), few.limit(0)).count() == 0
