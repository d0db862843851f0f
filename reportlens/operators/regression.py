"""Logistic regression on counted cells, fitted by Newton steps that each sum over all cells on Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100
SMALLEST_STEP = 1e-10


def _sums(cells: DataFrame, place: dict[tuple[str, str], int], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of the cells at ``weights``, its gradient and its negated Hessian."""
    size = len(weights)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last row holds the gradient and, in the corner, the log-likelihood.
        sums = np.zeros((size + 1, size + 1))
        for batch in batches:
            for features, hits, n in zip(batch["features"], batch["hits"], batch["n"]):
                at = [place[f["term"], f["level"]] for f in features]
                x = np.array([f["x"] for f in features])
                odds = x @ weights[at]
                share = 1 / (1 + np.exp(-odds))
                sums[np.ix_(at, at)] += n * share * (1 - share) * np.outer(x, x)
                sums[size, at] += (hits - n * share) * x
                sums[size, size] += hits * odds - n * np.logaddexp(0, odds)
        row, column = np.nonzero(sums)
        yield pd.DataFrame({"i": row, "j": column, "value": sums[row, column]})

    found = cells.mapInPandas(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1, size + 1))
    for r in found.collect():
        total[r["i"], r["j"]] = r["value"]
    return total[size, size], total[size, :size], total[:size, :size]


def log_odds(cells: DataFrame, always: list[tuple[str, str]]) -> list[tuple[str, str, int, float, float]]:
    """Coefficients of the log odds of a hit, with half their sum of squares as a penalty.

    ``cells`` has ``hits`` among ``n`` rows and their ``features``, an array of
    ``(term, level, x)`` in which no feature repeats.  Returns term, level, rows
    with that feature, coefficient and standard error; the features in
    ``always`` also when no cell has them.  The driver holds one square matrix
    with a row for each feature, and no cells.  A step that would lower the
    penalised likelihood is halved.
    """
    counted = cells.select(F.explode("features").alias("f"), "n").groupBy("f.term", "f.level").agg(F.sum("n").alias("n"))
    rows = {(r["term"], r["level"]): r["n"] for r in counted.collect()}
    features = sorted(rows.keys() | set(always))
    place = {feature: i for i, feature in enumerate(features)}
    start, step, best = np.zeros(len(features)), np.zeros(len(features)), -np.inf
    for _ in range(MAX_STEPS):
        weights = start + step
        likelihood, gradient, curvature = _sums(cells, place, weights)
        likelihood -= weights @ weights / 2
        if likelihood < best - 1e-9 * abs(best):
            step = step / 2
            continue
        curvature += np.eye(len(features))
        start, best, step = weights, likelihood, np.linalg.solve(curvature, gradient - weights)
        if np.abs(step).max() < SMALLEST_STEP:
            break
    errors = np.sqrt(np.diag(np.linalg.inv(curvature)))
    return [(*f, rows.get(f, 0), float(w), float(e)) for f, w, e in zip(features, start, errors)]
