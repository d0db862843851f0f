"""A class-based bigram language model for scoring documents.

Every word of the training texts belongs to a class.  A token's probability is
that of its class after the class of the previous token, times that of the word
within its class.  Classes are found by exchange clustering, which moves words
to the class that makes the class bigrams of the corpus most likely:

1. The CORE most frequent words are exchanged one by one until no move helps.
2. The words held in memory (the FREQUENT most frequent ones) move to their best
   class by the classes that stand before and after them.
3. All other words move to their best class by the classes that stand before
   them.  As context for the next token they share one state of their own, so a
   scan of the texts needs no more than the words in memory.

Spark counts the neighbours of each word by class, and tasks move the words.
Words are lower-cased in A-Z only; each text ends with an end token, which also
stands before its first word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.session import run_dir, write_table

END = b""
CORE = 512
CLASSES = 48
#: What can stand next to a token: a word of one of the classes, or a word that is not in memory.
STATES = CLASSES + 1
PASSES = 6
#: So many of the most frequent words are looked up in memory, all others by a join.
FREQUENT = 100_000
WORDS_IN_MEMORY = 300_000
SMOOTHING = 4.0


def tokens(text: str | None) -> list[bytes]:
    """The words of a text and the end token."""
    return [*(text or "").encode().lower().split(), END]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens(text))
            if len(counts) > WORDS_IN_MEMORY:
                yield pd.DataFrame(counts.items(), columns=["word", "n"])
                counts.clear()
    yield pd.DataFrame(counts.items(), columns=["word", "n"])


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A few hundred texts at a time, so that the numbers of their tokens stay small."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield batch.iloc[start : start + 256]


def _numbered(texts: pd.Series, index: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The numbers of all tokens after a first end token, each text's token count, and the words without number.

    Those words get the number ``len(index)``.
    """
    numbers, rare = [np.zeros(1, np.int64)], []
    for text in texts:
        found = tokens(text)
        at = np.fromiter(map(index.get, found, repeat(len(index))), np.int64, len(found))
        rare += [found[i] for i in np.flatnonzero(at == len(index))]
        numbers.append(at)
    return np.concatenate(numbers), np.fromiter(map(len, numbers[1:]), np.int64), rare


def cluster(pairs: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> np.ndarray:
    """A class for each word, from how often word ``i`` is followed by word ``j``.

    Starts with words dealt out by frequency and exchanges them until no move
    raises the likelihood of the class bigrams, or ``passes`` are over.
    """
    weight = lambda n: n * np.log(np.maximum(n, 1))
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    of = np.empty(len(pairs), int)
    of[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    for _ in range(passes):
        moved = 0
        for unit in order:
            old, same = of[unit], pairs[unit, unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[old] -= same
            left[old] -= same
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= same
            rows, columns = table.sum(axis=1) + left, table.sum(axis=0) + right
            gain = (weight(table + right) - weight(table)).sum(axis=1)
            gain += (weight(table.T + left) - weight(table.T)).sum(axis=1)
            own = np.diagonal(table)
            gain += weight(own + right + left + same) + weight(own) - weight(own + right) - weight(own + left)
            gain -= weight(rows + right.sum() + same) - weight(rows)
            gain -= weight(columns + left.sum() + same) - weight(columns)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += same
            if new != old:
                moved += 1
                of[unit] = new
                for sums, counts in ((after, pairs[:, unit]), (before, pairs[unit])):
                    sums[:, old] -= counts
                    sums[:, new] += counts
        if not moved:
            break
    return of


def _core_pairs(texts: DataFrame, index: dict[bytes, int]) -> np.ndarray:
    """How often each core word follows each other one; the last row and column stand for all other words."""
    width = CORE + 1
    shared = texts.sparkSession.sparkContext.broadcast({word: i for word, i in index.items() if i < CORE})

    def followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        core, pairs = shared.value, np.zeros(width * width, np.int64)
        for batch in _slices(batches):
            at, _, _ = _numbered(batch["text"], core)
            at[at == len(core)] = CORE
            np.add.at(pairs, at[:-1] * width + at[1:], 1)
        seen = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": seen, "n": pairs[seen]})

    counted = texts.select("text").mapInPandas(followed, "pair long, n long")
    summed = counted.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(width * width)
    pairs[summed["pair"].to_numpy(int)] = summed["n"]
    return pairs.reshape(width, width)


def _neighbours(
    texts: DataFrame, index: dict[bytes, int], states: np.ndarray, units: np.ndarray, others: bool
) -> DataFrame:
    """Counts the states next to each unit, and with ``others`` those before each word not in ``index``.

    ``states`` and ``units`` hold the state and the unit of each numbered word.
    Returns ``unit`` (-1 for a word without number), ``word`` (empty for a
    unit), ``n`` and ``seen``: each neighbouring state, plus STATES where it
    follows, plus 2 * STATES times its count.
    """
    shared = texts.sparkSession.sparkContext.broadcast((index, np.append(states, CLASSES), units))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, states, units = shared.value
        # One row more takes the words without number, which are counted by themselves.
        row = np.append(units, units.max() + 1) * 2 * STATES
        counts = np.zeros(row[-1] + 2 * STATES, np.int64)
        before: Counter[tuple[bytes, int]] = Counter()

        def words() -> pd.DataFrame:
            found = pd.DataFrame(before.keys(), columns=["word", "state"])
            return found.assign(unit=-1, n=list(before.values()))[["unit", "word", "state", "n"]]

        for batch in _slices(batches):
            at, _, rare = _numbered(batch["text"], index)
            state = states[at]
            np.add.at(counts, row[at[1:]] + state[:-1], 1)
            np.add.at(counts, row[at[:-1]] + STATES + state[1:], 1)
            if others:
                before.update(zip(rare, state[:-1][at[1:] == len(index)].tolist()))
                if len(before) > WORDS_IN_MEMORY:
                    yield words()
                    before.clear()
        if before:
            yield words()
        seen = np.flatnonzero(counts[: row[-1]])
        yield pd.DataFrame({"unit": seen // (2 * STATES), "word": b"", "state": seen % (2 * STATES), "n": counts[seen]})

    return (
        texts.select("text")
        .mapInPandas(counted, "unit int, word binary, state int, n long")
        .repartition("unit", "word")
        .groupBy("unit", "word", "state")
        .agg(F.sum("n").alias("n"))
        .groupBy("unit", "word")
        .agg(F.sum("n").alias("n"), F.collect_list(F.col("n") * 2 * STATES + F.col("state")).alias("seen"))
    )


def _moved(neighbours: DataFrame, table: np.ndarray) -> DataFrame:
    """Adds to each row of ``neighbours`` the class whose words have the likeliest neighbours.

    ``table`` counts how often each state follows each other one.  To first
    order, the likelihood of the class bigrams rises by just this sum of logs
    when a word joins a class.
    """
    share = table.sum(axis=0) + table.sum(axis=1) + 1
    share /= share.sum()
    likely = lambda counts: np.log((counts + SMOOTHING * share) / (counts.sum(axis=1, keepdims=True) + SMOOTHING))
    weights = np.vstack([likely(table.T[:CLASSES]).T, likely(table[:CLASSES]).T])

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                seen = np.concatenate(batch["seen"].to_list())
                profile = np.zeros((len(batch), 2 * STATES))
                profile[np.repeat(np.arange(len(batch)), batch["seen"].map(len)), seen % (2 * STATES)] = seen // (2 * STATES)
                yield batch.assign(**{"class": np.argmax(profile @ weights, axis=1)})

    return neighbours.mapInPandas(best, "unit int, word binary, n long, seen array<long>, class int")


@dataclass
class Model:
    """What scoring needs besides the table of words that are not in memory.

    ``index`` numbers the words in memory; ``counts`` and ``classes`` follow
    those numbers.  ``transitions`` has log10 of a class after a state,
    ``spread`` per class log10 of its tokens plus its distinct words plus one
    for all unseen words, and ``unseen`` log10 of an unseen word after a state.
    """

    index: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray
    spread: np.ndarray
    unseen: np.ndarray
    train_tokens: int
    distinct_words: int


def _least_frequent(words: DataFrame) -> float:
    """A count that at most FREQUENT words reach, from numbers of words by the logarithm of their count."""
    step = F.floor(F.log2("n") * 16)
    steps = words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    within = [row["step"] for row, upto in zip(steps, accumulate(r["count"] for r in steps)) if upto <= FREQUENT]
    return 2 ** ((within[-1] if within else steps[0]["step"] + 1 if steps else 0) / 16)


def train(texts: DataFrame, folder: str) -> tuple[Model, DataFrame]:
    """The model of all ``texts``, and ``word``, ``n``, ``class`` of the words it does not hold in memory.

    Only tables of bounded size reach the driver: the FREQUENT most frequent
    words with their classes, and counts by class or by pairs of core words.
    """
    counted = texts.select("text").mapInPandas(_counted, "word binary, n long")
    words = write_table(counted.groupBy("word").agg(F.sum("n").alias("n")), f"{folder}/words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = words.filter((F.col("n") >= _least_frequent(words)) | (F.length("word") == 0)).collect()
    held = {bytes(row["word"]): row["n"] for row in sorted(top, key=lambda r: (-r["n"], r["word"]))}
    held = {END: 0} | held
    index = {word: i for i, word in enumerate(held)}

    pairs = _core_pairs(texts, index)
    core = cluster(pairs[:CORE, :CORE], CLASSES)
    member = np.eye(STATES)[np.append(core, CLASSES)]
    classes = np.full(len(index), CLASSES)
    classes[:CORE] = core[: len(index)]
    near = _neighbours(texts, index, classes, np.arange(len(index)), others=False)
    for row in _moved(near.filter(F.col("unit") >= CORE), member.T @ pairs @ member).select("unit", "class").collect():
        classes[row["unit"]] = row["class"]

    near = write_table(_neighbours(texts, index, classes, classes, others=True), f"{folder}/neighbours")
    table = np.zeros((STATES, STATES))
    for row in near.filter(F.col("unit") >= 0).collect():
        for n, state in (divmod(seen, 2 * STATES) for seen in row["seen"]):
            table[(state, row["unit"]) if state < STATES else (row["unit"], state - STATES)] = n
    rare = write_table(_moved(near.filter(F.col("unit") < 0), table).drop("unit"), f"{folder}/classes")

    follows = table[:, :CLASSES].copy()
    seen = rare.select("class", F.explode("seen").alias("seen")).groupBy("class", (F.col("seen") % (2 * STATES)).alias("state"))
    for row in seen.agg(F.sum(F.floor(F.col("seen") / (2 * STATES))).alias("n")).collect():
        follows[row["state"], row["class"]] += row["n"]
    distinct = np.bincount(classes, minlength=CLASSES)
    for row in rare.groupBy("class").count().collect():
        distinct[row["class"]] += row["count"]
    sizes = follows.sum(axis=0)
    overall = (sizes + 1) / (sizes.sum() + CLASSES)
    smoothed = (follows + SMOOTHING * overall) / (follows.sum(axis=1, keepdims=True) + SMOOTHING)
    spread = sizes + distinct + 1
    model = Model(
        index,
        np.fromiter(held.values(), np.int64),
        classes,
        np.log10(smoothed),
        np.log10(spread),
        np.log10((smoothed / spread).sum(axis=1)),
        total["n"],
        total["v"],
    )
    return model, rare.drop("seen")


def _scored(shared) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sums each text's logs, with words that are not in memory taken as unseen and listed."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        states = np.append(model.classes, CLASSES)
        by_count = np.append(np.log10(model.counts + 1), 0.0)
        within = np.append(by_count[:-1] - model.spread[model.classes], 0.0)
        following = np.column_stack([model.transitions, model.unseen])
        for batch in _slices(batches):
            at, sizes, rare = _numbered(batch["text"], model.index)
            state, at = states[at], at[1:]
            starts = np.cumsum(sizes) - sizes
            absent = at == len(model.index)
            n_rare = np.add.reduceat(absent.astype(np.int64), starts)
            ends = np.cumsum(n_rare)
            before = state[:-1][absent]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n_tokens": sizes,
                    "n_frequent": sizes - n_rare,
                    "by_count": np.add.reduceat(by_count[at], starts),
                    "by_class": np.add.reduceat(following[state[:-1], state[1:]] + within[at], starts),
                    "rare": [rare[end - n : end] for n, end in zip(n_rare, ends)],
                    "before": [before[end - n : end] for n, end in zip(n_rare, ends)],
                }
            )

    return scored


def score(docs: DataFrame, model: Model, words: DataFrame, folder: str) -> DataFrame:
    """The log10 probability of each text, by the model and by word counts alone.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (each token
    by its add-one smoothed count) and ``score``.  The rarer words' counts and
    classes are joined in; none of them can dominate, for each is rarer than
    all those kept in memory.  Null and empty texts consist of the end token;
    repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = (
        "doc_id long, n_tokens long, n_frequent long, by_count double, by_class double, "
        "rare array<binary>, before array<int>"
    )
    scored = write_table(
        docs.select("doc_id", "text")
        .mapInPandas(_scored(shared), schema)
        .withColumn("line", F.monotonically_increasing_id()),
        f"{folder}/scored",
    )
    # What a known word adds to the sum that took it as unseen, by the state before it and its class.
    known = (model.transitions - model.spread - model.unseen[:, None]).ravel().tolist()
    rare = (
        scored.select("line", F.explode(F.arrays_zip("rare", "before")).alias("at"))
        .select("line", F.col("at.rare").alias("word"), F.col("at.before").alias("before"))
        .join(words, "word")
        .groupBy("line")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_count"),
            F.sum(F.get(F.lit(known), F.col("before") * CLASSES + F.col("class"))).alias("rare_class"),
        )
    )
    rare_count = F.coalesce("rare_count", F.lit(0.0))
    every = float(np.log10(model.train_tokens + model.distinct_words + 1))
    return scored.drop("rare", "before").join(rare, "line", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("by_count") + rare_count - F.col("n_tokens") * every).alias("base_score"),
        (F.col("by_class") + rare_count + F.coalesce("rare_class", F.lit(0.0))).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in seven, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all ``documents`` by a model of those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    written = run_dir(spark, "class_lm")
    model, words = train(docs.filter(~held_out(F.col("doc_id"))), written)
    return score(docs, model, words, written).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
