"""Stretches of a text in which the same few words repeat over and over.

A run is a stretch of words that repeats with a period, holds three periods and
24 words at least, and can be extended on neither side.  Every word of a run
occurs in it three times or more.  So a text is split at words that are rarer
than that, then each segment at words that are rare within it, until none is.
Little of an ordinary text is left.  What is left is scanned for words equal to
those a lag further on.  Only lags at which a whole window of words recurs are
tried, so a text of many frequent words costs no more than a few sorts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlens.llm.text import packed

PERIODS = 3
SHORTEST = 24
#: Texts are scanned together up to about so many characters.
CHARACTERS_A_SCAN = 2_000_000
#: Splitting ends when it removes less than this share of the words left; the scan is exact on any rest.
STABLE = 0.01
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _segment_ends(places: np.ndarray) -> np.ndarray:
    """For each of the ascending ``places``, the index at which its stretch of neighbours ends."""
    stops = np.append(np.flatnonzero(np.diff(places) != 1) + 1, len(places))
    return np.repeat(stops, np.diff(stops, prepend=0))


def _frequent(places: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places whose words occur often enough within their segment, and these words."""
    removed = len(places)
    while len(places) and removed > STABLE * len(places):
        ends = _segment_ends(places)
        _, which, counts = np.unique(ends * (words.max() + 1) + words, return_inverse=True, return_counts=True)
        lengths = np.bincount(ends)[ends]
        stay = (counts[which] >= PERIODS) & (lengths >= SHORTEST)
        removed = len(stay) - np.count_nonzero(stay)
        places, words = places[stay], words[stay]
    return places, words


def _scan(words: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Start, length and period of the runs within segments, as rows of arrays.

    Within a run, a window at least as long as the period first recurs exactly a
    period further on.  So windows of 1, 2, 4 ... words find the periods up to
    their own length, and places in a row that recur at one lag make a run.
    """
    at, rank, size = np.arange(len(words)), words.copy(), 1
    while len(at):
        order = at[np.argsort(rank[at], kind="stable")]
        same = rank[order[1:]] == rank[order[:-1]]
        here, ahead = order[:-1][same], order[1:][same]
        fits = (ahead - here > size // 2) & (ahead - here <= size) & (ahead + size <= ends[here])
        lag = np.zeros(len(words) + 1, np.int64)
        lag[here[fits]] = (ahead - here)[fits]
        edges = np.flatnonzero(np.diff(lag, prepend=0))
        starts, stops = edges[:-1], edges[1:]
        periods = lag[starts]
        lengths = stops - starts - 1 + size + periods
        found = (periods > 0) & (lengths >= np.maximum(SHORTEST, PERIODS * periods))
        yield np.stack([starts[found], lengths[found], periods[found]], axis=1)

        recurs = np.zeros(len(words), bool)
        recurs[here] = recurs[ahead] = True
        at = at[recurs[at] & (at + 2 * size <= ends[at])]
        at = at[recurs[at + size]]
        pairs = rank[at] * (rank.max() + 1) + rank[at + size]
        rank[at] = np.unique(pairs, return_inverse=True)[1]
        size *= 2


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Per text, given as its words, the rows (start, length, period) of its runs by start, then period."""
    numbers: dict[bytes, int] = {}
    offsets = np.cumsum([0, *(len(words) + 1 for words in texts)])
    places = np.delete(np.arange(offsets[-1]), offsets[1:] - 1)
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in words), np.int64, len(places))
    places, words = _frequent(places, words)
    if not len(places):
        return [np.zeros((0, 3), np.int64)] * len(texts)
    runs = np.concatenate(list(_scan(words, _segment_ends(places))))
    runs[:, 0] = places[runs[:, 0]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], offsets)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts, cuts[1:], offsets)]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, each run cut down to its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of some 2 million characters, or one longer text."""
    start, size = 0, 0
    for k, text in enumerate(batch["text"]):
        length = text.as_buffer().size if text.is_valid else 0
        if k > start and size + length > CHARACTERS_A_SCAN:
            yield batch.slice(start, k - start)
            start, size = k, 0
        size += length
    yield batch.slice(start)


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _slices(batch):
            texts = [(text or "").encode().split() for text in rows["text"].to_pylist()]
            runs = find_runs(texts)
            listed = [[dict(zip(("start", "length", "period"), run)) for run in of.tolist()] for of in runs]
            collapsed = [collapse(words, of).decode() for words, of in zip(texts, runs)]
            yield pa.RecordBatch.from_arrays(
                [rows["row"], pa.array(map(len, texts), pa.int64()), pa.array(listed, _ARROW_RUNS), pa.array(collapsed)],
                ["row", "n_words", "runs", "collapsed"],
            )


def collapse_runs(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Documents packed in ``row`` with ``n_words``, their ``runs``, and the text ``collapsed`` to one period of each.

    ``row`` holds the columns named in ``carry``, or all.  A run has ``start``
    (the number of its first word), ``length`` and ``period`` in words; runs may
    overlap.  A null or empty text has no words, no runs and an empty result.
    """
    rows = packed(docs, carry, text=F.col("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_with_runs, f"row {kind}, n_words bigint, runs {_RUNS}, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with most periods, the earliest and then the shortest period of equal ones; null without runs."""
    return F.aggregate(
        runs,
        F.get(runs, 0),
        lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs, ["doc_id"]).withColumn("most", most_repeated(F.col("runs")))
    return found.select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
