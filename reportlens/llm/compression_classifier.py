"""Quality scores from how well a text compresses after good and after bad texts.

Two zstandard dictionaries are built, one from texts labelled good and one from
those labelled bad.  A text is compressed with both, in blocks so short that the
dictionary matters throughout a long text.  The difference of the two sizes, as
a share of their sum, becomes a probability by a logistic curve fitted to
labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.llm.text import packed
from reportlens.session import run_dir, write_table

#: At most so many texts of each label make the dictionaries, and as many others fit the curve.
SAMPLE = 3000
#: Of each such text, so many blocks spread over its whole length.
BLOCKS_A_TEXT = 24
BLOCK_BYTES = 256
DICTIONARY_BYTES = 32_768
LEVEL = 3


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)]


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Some blocks of each text, evenly spread."""
    for batch in batches:
        taken = []
        for text in batch["text"]:
            blocks = _blocks(text)
            taken.append(blocks[:: -(-len(blocks) // BLOCKS_A_TEXT) or 1])
        yield pd.DataFrame({"good": batch["good"], "block": taken}).explode("block").dropna()


def _dictionary(blocks: list[bytes]) -> bytes:
    """What many of the blocks have in common; the blocks themselves if they are too few to tell."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _sampled(labels: DataFrame, sample: int, for_dictionaries: bool) -> DataFrame:
    """``doc_id`` and ``good`` of at most ``sample`` documents a label, always the same ones.

    Which of the two uses a document has depends on its id alone.
    """
    drawn = F.xxhash64(F.lit("sample"), "doc_id")
    use = labels.filter((drawn % 2 == 0) == for_dictionaries)
    best = lambda good: use.filter(F.col("good") == good).orderBy(drawn, "doc_id").limit(sample)
    return best(True).unionAll(best(False))


def build_dictionaries(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[bytes, bytes] | None:
    """Dictionaries of good and of bad texts; None while either kind lacks text.

    ``labels`` has ``doc_id`` and the boolean ``good``.  What reaches the driver is
    bounded by ``sample`` and the blocks taken from a text.
    """
    chosen = _sampled(labels, sample, for_dictionaries=True)
    found = (
        docs.select("doc_id", "text")
        .join(chosen, "doc_id")
        .select("good", "text")
        .mapInPandas(_spread, "good boolean, block binary")
        .toPandas()
    )
    good, bad = (sorted(map(bytes, found["block"][found["good"] == kind])) for kind in (True, False))
    return (_dictionary(good), _dictionary(bad)) if good and bad else None


def _compressed_size(dictionary: bytes) -> Callable[[list[bytes]], int]:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    compressor = zstandard.ZstdCompressor(
        dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False
    )
    return lambda blocks: sum(len(compressor.compress(block)) for block in blocks)


def size_differences(docs: DataFrame, dictionaries: tuple[bytes, bytes], carry: list[str] | None = None) -> DataFrame:
    """Documents packed in ``row`` with ``difference``, from -1 to 1, higher if the good dictionary serves better.

    ``row`` holds the columns named in ``carry``, or all.  Null and empty texts
    have a difference of 0.
    """
    rows = packed(docs, carry, text=F.col("text"))
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        after_good, after_bad = map(_compressed_size, shared.value)
        for texts in batches:
            sizes = [(after_good(blocks), after_bad(blocks)) for blocks in map(_blocks, texts)]
            yield pd.Series([(bad - good) / max(bad + good, 1) for good, bad in sizes], dtype=float)

    return rows.select("row", difference("text").alias("difference"))


def fit_curve(differences: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that makes the labels likeliest, by Newton's method.

    A good and a bad example at 0 keep both finite when the labels are parted or missing.
    """
    x = np.stack([np.append(differences, [0, 0]), np.ones(len(differences) + 2)], axis=1)
    y, weights = np.append(good, [1, 0]).astype(float), np.zeros(2)
    spread = x[:, 0].std() or 1.0
    x[:, 0] /= spread
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, x.T @ (y - p) - 1e-3 * weights)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0] / spread), float(weights[1])


def score_quality(
    docs: DataFrame, labels: DataFrame, carry: list[str] | None = None, sample: int = SAMPLE
) -> DataFrame:
    """Documents packed in ``row`` with ``score``, the probability that they would be labelled good.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the boolean
    ``good`` of the documents to learn from, nulls ignored.  Only the text decides
    a score.  Null and empty texts score as one that neither dictionary suits
    better; without labels of both kinds every text does.
    """
    known = labels.select("doc_id", "good").dropna()
    dictionaries = build_dictionaries(docs, known, sample)
    if dictionaries is None:
        return packed(docs, carry, score=F.lit(0.5))
    keep = list(dict.fromkeys([*(carry or docs.columns), "doc_id"]))
    folder = run_dir(docs.sparkSession, "compression_classifier")
    scored = write_table(size_differences(docs, dictionaries, keep), f"{folder}/differences")
    examples = (
        scored.select("row.doc_id", "difference")
        .join(_sampled(known, sample, for_dictionaries=False), "doc_id")
        .select("difference", "good")
        .orderBy("difference", "good")
        .toPandas()
    )
    slope, offset = fit_curve(examples["difference"].to_numpy(float), examples["good"].to_numpy(bool))
    return scored.select("row", _logistic(F.col("difference") * slope + offset).alias("score"))


def _logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Scores all ``documents`` after the quality marks in ``labels``, a quarter of which is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = lambda doc_id: F.crc32(F.col(doc_id).cast("string")) % 4 == 2
    marks = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out("doc_id"))
    scored = score_quality(docs, marks.select("doc_id", (F.col("quality") == 1).alias("good")), ["doc_id"])
    return scored.select(
        "row.doc_id",
        held_out("row.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
