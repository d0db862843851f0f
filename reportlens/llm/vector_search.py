"""Nearest neighbours by inner product with a vantage-point tree per shard.

Vectors are cut into shards of bounded size.  Each shard builds a tree whose
nodes part its vectors by their distance to a vantage point; a branch that the
triangle inequality puts beyond the nearest found so far is skipped.  Distances
are Euclidean in one more dimension, which gives all vectors of a shard the
same length and so the order of their inner products.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
QUERY_ROWS = 4096
LEAF = 128


@dataclass
class Node:
    """A vantage point with the radius that parts its two branches, or a leaf's rows."""

    rows: np.ndarray | None = None
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build(points: np.ndarray, rows: np.ndarray) -> Node:
    """A tree over ``points[rows]``; rows at equal distances all go to the inner branch."""
    if len(rows) <= LEAF:
        return Node(rows=rows)
    vantage = points[rows[0]]
    distances = np.linalg.norm(points[rows] - vantage, axis=1)
    radius = float(np.median(distances))
    near = distances <= radius
    if near.all():
        return Node(rows=rows)
    return Node(None, vantage, radius, build(points, rows[near]), build(points, rows[~near]))


class Search:
    """The nearest ``count`` distinct vectors of a shard for a block of queries, ties to the earlier row.

    ``found`` has their rows in any order.

    A branch is skipped when it lies farther than the worst neighbour found so
    far, that distance divided by ``relax``.  1 keeps the search exact; more
    skips branches that might hold a neighbour.
    """

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, count: int, relax: float = 1.0):
        squares = (vectors**2).sum(axis=1)
        self.reach = squares.max()
        lift = np.sqrt(np.maximum(self.reach - squares, 0))
        self.points = np.column_stack([vectors, lift])
        self.queries = np.column_stack([queries, np.zeros(len(queries))])
        self.sizes = (queries**2).sum(axis=1)
        self.relax = relax
        count = min(count, len(vectors))
        self._start(count)
        root = build(self.points, np.arange(len(vectors)))
        self._home(root, np.arange(len(queries)))
        self.bound = self.worst
        self._start(count)
        self._visit(root, np.arange(len(queries)))

    def _distances(self, node: Node, who: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.queries[who] - node.vantage, axis=1)

    def _start(self, count: int) -> None:
        """Makes room for ``count`` rows a query; rows below 0 stand for none."""
        self.scores = np.full((len(self.queries), count), -np.inf)
        self.found = np.tile(np.arange(-count, 0), (len(self.queries), 1))
        self.worst = np.full((len(self.queries), 1), -np.inf)

    def _take(self, rows: np.ndarray, who: np.ndarray) -> None:
        """Keeps the best of what the queries ``who`` have and the given rows, in any order."""
        count = self.scores.shape[1]
        scores = self.queries[who] @ self.points[rows].T
        reached = (scores >= self.worst[who]).any(axis=1)
        who = who[reached]
        scores = np.hstack([self.scores[who], scores[reached]])
        found = np.hstack([self.found[who], np.broadcast_to(rows, (len(who), len(rows)))])
        worst = -np.partition(-scores, count - 1)[:, count - 1 : count]
        kept = scores >= worst
        # Where more rows than fit are kept, only the earliest of those just at the worst score stay.
        tied = kept.sum(axis=1) > count
        equal = scores[tied] == worst[tied]
        room = count - (kept[tied] & ~equal).sum(axis=1, keepdims=True)
        last = found[tied]
        last[~equal] = len(self.points)
        last.sort()
        last = np.take_along_axis(last, room - 1, 1)
        kept[tied] &= ~equal | (found[tied] <= last)
        self.scores[who] = scores[kept].reshape(-1, count)
        self.found[who] = found[kept].reshape(-1, count)
        self.worst[who] = worst

    def _home(self, node: Node, who: np.ndarray) -> None:
        """Searches the one leaf each query falls in, for a first bound."""
        if not len(who):
            return
        if node.rows is not None:
            self._take(node.rows, who)
            return
        near = self._distances(node, who) <= node.radius
        self._home(node.inner, who[near])
        self._home(node.outer, who[~near])

    def _visit(self, node: Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if node.rows is not None:
            self._take(node.rows, who)
            return
        distances = self._distances(node, who)
        for branch, gap in ((node.inner, distances - node.radius), (node.outer, node.radius - distances)):
            worst = np.maximum(self.worst[who], self.bound[who])[:, 0]
            lengths = self.sizes[who] + self.reach
            # The slack covers rounding, so that rows as near as the worst neighbour are still compared.
            beyond = np.sqrt(np.maximum(lengths - 2 * worst, 0) + 1e-12 * lengths) / self.relax
            self._visit(branch, who[gap <= beyond])


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not 0."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    queries: DataFrame, vectors: DataFrame, count: int = 20, relax: float = 1.0
) -> DataFrame:
    """The ``count`` vectors with the largest inner product for every query, another row than its own.

    Both tables have ``vec_id`` and ``embedding``; result: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties by the smaller id.  Null,
    zero and non-finite vectors take no part, vectors of different lengths do
    not meet.  Equal vectors are searched as one, so copies cost nothing more.
    Every block of queries meets every shard once.
    """
    shards = max(1, ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, ceil(queries.count() / QUERY_ROWS))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    columns = ["vec_id", "embedding", F.size("embedding").alias("length")]
    stored = vectors.filter(usable(F.col("embedding"))).select(
        *columns, part(shards).alias("shard"), every(blocks).alias("block")
    )
    asked = queries.filter(usable(F.col("embedding"))).select(
        *columns, part(blocks).alias("block"), every(shards).alias("shard")
    )

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if asked.empty or stored.empty:
            return pd.DataFrame(columns=names)
        stored = stored.sort_values("vec_id")
        ids = stored["vec_id"].to_numpy().astype(np.int64)
        rows = np.stack(stored["embedding"]).astype(np.float64)
        _, first, copy_of = np.unique(rows, axis=0, return_index=True, return_inverse=True)
        # Distinct vectors in the order of their smallest ids, which decide ties.
        by_id = np.argsort(first)
        vectors, copy_of = rows[first[by_id]], np.argsort(by_id)[copy_of.ravel()]
        order = np.argsort(copy_of, kind="stable")
        starts = np.searchsorted(copy_of[order], np.arange(len(vectors) + 1))
        questions = np.stack(asked["embedding"]).astype(np.float64)
        result = []
        for own, question, found in zip(
            asked["vec_id"], questions, Search(vectors, questions, count + 1, relax).found
        ):
            found = found[found >= 0]
            scores = (vectors[found] * question).sum(axis=1)
            near = [
                (-score, vec_id)
                for score, row in zip(scores.tolist(), found)
                for vec_id in ids[order[starts[row] : starts[row + 1]][: count + 1]].tolist()
                if vec_id != own
            ]
            result += [(own, vec_id, -score) for score, vec_id in sorted(near)[:count]]
        return pd.DataFrame(result, columns=names)

    keys = ["length", "shard", "block"]
    found = (
        asked.groupBy(*keys)
        .cogroup(stored.groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other ``embeddings`` of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors.filter("vec_id % 20 = 0"), vectors)
