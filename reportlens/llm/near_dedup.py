"""Near-duplicate documents found with weighted minwise signatures.

A text is the weighted set of its five-word shingles, a shingle's weight being
how often it occurs.  Every unit of weight is a region of its own at which
hashed darts arrive one after another, the same ones in every text.  Each dart
belongs to one coordinate of the signature and the earliest keeps it, so two
texts agree in a coordinate as often as their weighted sets overlap.  A text
throws about ``k log k`` darts for ``k`` coordinates, however long it is.

Texts that agree in a band of coordinates may be similar.  Those that meet
another one get a longer signature.  These are compared first, then the texts
themselves word by word; those with a similarity of 0.8 or more are linked, and
linked texts form a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportlens.llm.components import connected
from reportlens.llm.text import packed
from reportlens.session import run_dir, write_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
#: Coordinates of the longer signature, one byte each, and how many of them are compared first.
LONG, BRIEF = 1024, 128
#: Texts are compared if these shares of the first and of all coordinates agree, four standard errors below SIMILARITY.
BRIEF_AGREEMENT, AGREEMENT = 0.66, 0.75
DARTS_A_THROW = 8
#: About so many texts of a key are held against as many others at a time.
BLOCK = 256
#: About so many pairs of texts are compared word by word at a time.
PAIRS = 2000
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LARGEST = np.iinfo(np.int64).max


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers, so that near ones give unrelated results."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word, from differences of a running polynomial over the bytes."""
    data = np.frombuffer(f" {text} ".encode(), np.uint8)
    edges = np.flatnonzero(np.diff(_WHITE[data].astype(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = _BYTE_CODES[data]
    hashes, place, lengths = np.zeros(len(starts), np.uint64), starts.copy(), ends - starts
    for step in range(int(lengths.max())):
        at = np.flatnonzero(lengths > step) if step else slice(None)
        hashes[at] = (hashes[at] ^ codes[place[at] + step]) * _BASE
        hashes[at] ^= hashes[at] >> np.uint64(29)
    return _mix(hashes + lengths.astype(np.uint64))


def shingles(text: str) -> np.ndarray:
    """Hashes of all runs of five words, repeats included; of all words together in a shorter text."""
    words = word_hashes(text)
    size = min(SHINGLE, len(words))
    if not size:
        return words
    found = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        found = _mix(found * _BASE + words[k : k + len(found)])
    return found


def _regions(elements: np.ndarray) -> np.ndarray:
    """One region for each unit of weight: the n-th occurrence of an element has its own."""
    ordered = np.sort(elements)
    place = np.arange(len(ordered))
    first = np.maximum.accumulate(np.where(np.diff(ordered, prepend=~ordered[:1]) != 0, place, 0))
    return _mix(ordered + (place - first).astype(np.uint64) * _BASE)


def signature(elements: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """When the earliest dart of each coordinate arrives, for a weighted set given with its repeats.

    Darts arrive at a region in unit-rate random gaps.  All those before the
    time ``reach`` are thrown; while a coordinate has none, ``reach`` doubles.
    """
    regions, found = _regions(elements), np.full(size, np.inf)
    reach = size * (np.log(size) + 2) / len(regions)
    while not np.isfinite(found).all():
        found[:] = np.inf
        here, arrived, thrown = regions, np.zeros(len(regions)), 0
        while len(here):
            turns = np.arange(thrown + 1, thrown + 1 + DARTS_A_THROW, dtype=np.uint64)
            darts = _mix(here[:, None] + turns * _BASE)
            gaps = -np.log(((darts >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
            times = arrived[:, None] + np.cumsum(gaps, axis=1)
            hits = times <= reach
            coordinates = (_mix(darts[hits]) % np.uint64(size)).astype(np.intp)
            np.minimum.at(found, coordinates, times[hits])
            more = hits[:, -1]
            here, arrived, thrown = here[more], times[more, -1], thrown + DARTS_A_THROW
        reach *= 2
    return found


def band_keys(text: str) -> np.ndarray | None:
    """The keys under which a text meets others, one for each band; None without words."""
    elements = shingles(text)
    if not len(elements):
        return None
    rows = signature(elements).view(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = _mix(keys * _BASE + rows[:, k])
    return keys.view(np.int64)


def sketch(text: str) -> bytes:
    """One byte for each coordinate of a text's longer signature."""
    return _mix(signature(shingles(text), LONG).view(np.uint64)).astype(np.uint8).tobytes()


def _weights(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text and how often each occurs."""
    return np.unique(shingles(text), return_counts=True)


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of two texts' five-word shingles."""
    (x, n), (y, m) = map(_weights, (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return float(shared / max(n.sum() + m.sum() - shared, 1))


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield texts[["digest"]].assign(keys=list(map(band_keys, texts["text"])))


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield texts.assign(sketch=list(map(sketch, texts["text"])))


def _agreeing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        a, b = (np.frombuffer(b"".join(pairs[name]), np.uint8) for name in ("brief_a", "brief_b"))
        agree = (a == b).reshape(len(pairs), BRIEF).mean(axis=1)
        yield pairs.loc[agree >= BRIEF_AGREEMENT, ["a", "b"]]


def _compared(pairs: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
    """The similar pairs; a text's shingles are laid out once for all texts it is held against."""
    found, counts = zip(*map(_weights, texts["text"]))
    numbers = np.unique(np.concatenate(found), return_inverse=True)[1]
    numbers = np.split(numbers, np.cumsum([len(x) for x in found])[:-1])
    held = {digest: (x, n, n.sum()) for digest, x, n in zip(texts["digest"], numbers, counts)}
    laid, alike = np.zeros(sum(map(len, found)), np.int64), []
    for a, others in pairs.groupby("a")["b"]:
        x, n, size = held[a]
        laid[x] = n
        for b in others:
            y, m, other_size = held[b]
            shared = np.minimum(laid[y], m).sum()
            if shared / (size + other_size - shared) >= SIMILARITY:
                alike.append((a, b))
        laid[x] = 0
    return pd.DataFrame(alike, columns=["a", "b"])


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of ``table`` for both ends."""
    of = lambda side: table.select(F.col("digest").alias(side), F.col(column).alias(f"{column}_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b")


def _distinct(pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b``, whichever way round and how often they come."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links(agreeing: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts are similar.

    The pairs are dealt out by both ends, so that a text with many of them is
    sent once for all those compared together.
    """
    close = write_table(agreeing, f"{folder}/close")
    side = max(1, ceil(sqrt(close.count() / PAIRS)))
    part = lambda end: F.pmod(F.xxhash64(end), F.lit(side))
    dealt = close.withColumn("part", part("a") * side + part("b"))
    ends = dealt.select(F.col("part").alias("sent_to"), F.explode(F.array("a", "b")).alias("digest")).distinct()
    compared = (
        dealt.groupBy("part")
        .cogroup(texts.join(ends, "digest").groupBy("sent_to"))
        .applyInPandas(_compared, "a binary, b binary")
    )
    return write_table(compared, f"{folder}/links")


def _meeting(docs: DataFrame, folder: str) -> DataFrame:
    """``key`` and ``digest`` of all distinct texts that share a key with another one.

    Copies of a text are no reason to meet: a key counts if the fingerprints of
    its texts differ.
    """
    signed = write_table(docs.mapInPandas(_keyed, "digest binary, keys array<long>"), f"{folder}/keys")
    keyed = signed.select("digest", F.explode("keys").alias("key"))
    fingerprint = F.xxhash64("digest")
    shared = keyed.groupBy("key").agg(F.min(fingerprint).alias("least"), F.max(fingerprint).alias("most"))
    return write_table(
        keyed.join(shared.filter("least != most").select("key"), "key").distinct(), f"{folder}/meeting"
    )


def similar_groups(docs: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` for the digests of all distinct texts that are similar to another.

    ``docs`` has ``digest`` and ``text``, copies included.  All texts that share a
    key are first held against two of them: the text that meets most others over
    all its keys, such as the original of many copies, and the first by digest.
    This joins large groups at little cost.

    A text may be similar to others of its key but to neither of those.  So
    where a key's texts are then in several groups, every two of them from
    different groups are compared.
    """
    meeting = _meeting(docs, folder)
    texts = write_table(
        _first_copies(docs)
        .join(meeting.groupBy("digest").agg(F.collect_list("key").alias("keys")), "digest")
        .select("digest", "text", "keys")
        .mapInPandas(_sketched, "digest binary, text string, keys array<long>, sketch binary"),
        f"{folder}/texts",
    )
    counts = meeting.groupBy("key").agg(F.count("*").alias("texts"))
    meets = write_table(
        meeting.join(counts, "key").groupBy("digest").agg(F.sum("texts").alias("met")), f"{folder}/met"
    )
    leaders = (
        meeting.join(meets, "digest")
        .groupBy("key")
        .agg(F.max(F.struct("met", "digest"))["digest"].alias("central"), F.min("digest").alias("first"))
    )
    led = meeting.join(write_table(leaders, f"{folder}/leaders"), "key")
    pairs = led.select(F.col("digest").alias("a"), F.explode(F.array("central", "first")).alias("b")).filter("a != b")
    briefs = texts.select("digest", F.substring("sketch", 1, BRIEF).alias("brief"))
    agreeing = _with_both(_distinct(pairs), briefs, "brief").mapInPandas(_agreeing, "a binary, b binary")
    links = _links(agreeing, texts, f"{folder}/leading")
    roots = connected(links, f"{folder}/leading_groups")
    between = _links(_between_groups(meeting, roots, texts, folder), texts, f"{folder}/between")
    if between.isEmpty():
        return roots
    return connected(links.union(between), f"{folder}/groups")


def _first_copies(docs: DataFrame, *order: Column) -> DataFrame:
    """One row for each ``digest``, the first by ``order``; tasks drop other copies before they send rows."""
    copies = Window.partitionBy("digest").orderBy(*order or ("digest",))
    return docs.withColumn("copy", F.row_number().over(copies)).filter("copy = 1").drop("copy")


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, ordered by ``block``, cut so that no block is parted."""
    rest = None
    for batch in batches:
        rows = pd.concat([rest, batch], ignore_index=True)
        last = rows["block"] == rows["block"].iloc[-1]
        yield rows[~last]
        rest = rows[last]
    if rest is not None:
        yield rest


def _least_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least key that each row of ``a`` shares with that of ``b``; unused places hold the largest integer."""
    shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
    return np.where(shared, a, _LARGEST).min(axis=1)


def _agreeing_across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of a text that ``asks`` and one ``asked``, in one block but not one group, whose signatures agree.

    Two texts that share several keys are a pair under the least of them only,
    and once if both are outside their key's largest group.
    """
    for rows in _whole_blocks(batches):
        if rows.empty:
            continue
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), LONG)
        keys = np.full((len(rows), BANDS), _LARGEST)
        keys[np.arange(BANDS) < rows["keys"].map(len).to_numpy()[:, None]] = np.concatenate(rows["keys"].to_numpy())
        digests, key, block, asks, asked, outside = (
            rows[name].to_numpy() for name in ("digest", "key", "block", "asks", "asked", "outside")
        )
        groups, order = pd.factorize(rows["root"])[0], np.unique(digests, return_inverse=True)[1]
        for members in np.split(np.arange(len(rows)), np.flatnonzero(block[1:] != block[:-1]) + 1):
            a, b = members[asks[members]], members[asked[members]]
            agree = np.zeros((len(a), len(b)), np.uint8)
            for x, y in zip(sketches[a, :BRIEF].T, sketches[b, :BRIEF].T):
                agree += x[:, None] == y
            once = ~outside[b] | (order[a][:, None] < order[b])
            i, j = np.nonzero((agree >= BRIEF_AGREEMENT * BRIEF) & (groups[a][:, None] != groups[b]) & once)
            for start in range(0, len(i), PAIRS):
                x, y = a[i[start : start + PAIRS]], b[j[start : start + PAIRS]]
                close = (sketches[x] == sketches[y]).mean(axis=1) >= AGREEMENT
                x, y = x[close], y[close]
                here = _least_shared(keys[x], keys[y]) == key[x]
                yield pd.DataFrame({"a": digests[x[here]], "b": digests[y[here]]})


def _between_groups(meeting: DataFrame, roots: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """All pairs of texts that share a key but no group, and whose long signatures agree.

    Each text outside a key's largest group meets all texts of the key.  Most
    keys fit into one block.  Both sides of a crowded one are dealt into several,
    so that many tasks compare it and only the pairs that agree become rows.
    """
    members = write_table(
        meeting.join(roots, F.col("digest") == F.col("node"), "left").select(
            "key", "digest", F.coalesce("root", "digest").alias("root")
        ),
        f"{folder}/members",
    )
    groups = members.groupBy("key", "root").agg(F.count("*").alias("n"))
    mixed = (
        groups.groupBy("key")
        .agg(F.sum("n").alias("texts"), F.max(F.struct("n", "root")).alias("largest"), F.count("*").alias("groups"))
        .filter("groups > 1 and texts > 2")  # two texts have been compared as each other's leaders
        .select(
            "key",
            F.col("largest.root").alias("largest"),
            F.ceil((F.col("texts") - F.col("largest.n")) / BLOCK).alias("asking"),
            F.ceil(F.col("texts") / BLOCK).alias("all"),
        )
    )
    place = lambda parts: F.pmod(F.xxhash64("digest"), F.col(parts))
    every = lambda parts: F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)
    block = lambda i, j, asks, asked: F.struct(
        F.xxhash64("key", i, j).alias("block"), F.lit(asks).alias("asks"), F.lit(asked).alias("asked")
    )
    asks, zero = F.col("root") != F.col("largest"), F.lit(0).cast("long")
    among_asking = F.transform(every("asking"), lambda i: block(i, place("all"), False, True))
    among_all = F.transform(every("all"), lambda j: block(place("asking"), j, True, False))
    to = (
        F.when(F.col("all") == 1, F.array(block(zero, zero, asks, True)))
        .when(asks, F.concat(among_asking, among_all))
        .otherwise(among_asking)
    )
    dealt = (
        members.join(write_table(mixed, f"{folder}/mixed"), "key")
        .select("digest", "root", "key", asks.alias("outside"), F.inline(to).alias("block", "asks", "asked"))
        .join(texts.select("digest", "keys", "sketch"), "digest")
    )
    ordered = dealt.repartition("block").sortWithinPartitions("block")
    return ordered.mapInPandas(_agreeing_across, "a binary, b binary")


def _with_digest(docs: DataFrame, carry: list[str] | None) -> DataFrame:
    """Documents packed in ``row`` with the ``digest`` of their texts."""
    return packed(docs, carry, digest=F.unhex(F.md5(F.coalesce("text", F.lit("")))))


def _groups(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    return similar_groups(texts, run_dir(docs.sparkSession, "near_dedup"))


def group_documents(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Documents packed in ``row`` with ``group``, a key that near and exact copies share.

    ``row`` holds the columns named in ``carry``, or all.  Exact copies are
    folded before texts are compared, so thousands of them cost no more than one
    text.  Null and empty texts are copies of each other; a text shorter than
    five words is one shingle.
    """
    return (
        _with_digest(docs, carry)
        .join(_groups(docs), F.col("digest") == F.col("node"), "left")
        .select("row", F.coalesce("root", "digest").alias("group"))
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of copies, that with the smallest id, with the columns it came with.

    Nulls come after all ids.  Which texts stay is decided without the texts.
    """
    known, order = F.col("row.doc_id").isNull(), F.asc_nulls_last("row.doc_id")
    ids = _with_digest(docs, ["doc_id"]).groupBy("digest").agg(F.min(F.struct(known, "row.doc_id")).alias("id"))
    stay = (
        ids.join(_groups(docs), F.col("digest") == F.col("node"), "left")
        .groupBy(F.coalesce("root", "digest"))
        .agg(F.min(F.struct("id", "digest"))["digest"].alias("digest"))
        .select("digest")
    )
    return _first_copies(_with_digest(docs, None), order).join(stay, "digest", "leftsemi").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of ``documents`` its group of near copies, named by its smallest id, and the group's size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = run_dir(spark, "near_dedup")
    grouped = write_table(
        group_documents(docs, ["doc_id"]).select("row.doc_id", "group"), f"{written}/documents"
    )
    sizes = write_table(
        grouped.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size")),
        f"{written}/sizes",
    )
    return grouped.join(sizes, "group").select("doc_id", "group_id", "group_size")
