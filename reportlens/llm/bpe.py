"""What the byte-level BPE operators share: splitting texts and merging bytes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import regex

#: The split pattern of the byte-level vocabularies: no merge crosses its matches.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LONG_PIECE = 200
NEVER = 1 << 40
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_SPACE_AFTER_INK = re.compile(r"(?<=\S)(?= )")


def chunks(text: str) -> list[str]:
    """Cuts ``text`` before every blank that follows a visible character.

    PATTERN always starts a match there, so chunks can be encoded one by one
    and, as they repeat, be looked up.  The blank that starts each chunk but
    the first is left out.
    """
    if _SPACE_AFTER_SPACE.search(text):
        first, *rest = _SPACE_AFTER_INK.split(text)
        return [first, *(chunk[1:] for chunk in rest)]
    return text.split(" ")


class ChunkCache(dict):
    """Results of ``encode`` for chunks that follow a blank; emptied when it holds ``limit`` of them."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 900_000):
        self.encode, self.limit = encode, limit

    def __missing__(self, chunk: str) -> bytes:
        found = self.encode(f" {chunk}")
        if len(self) >= self.limit:
            self.clear()
        if len(chunk) < 100:
            self[chunk] = found
        return found

    def joined(self, text: str) -> bytes:
        """The results for all chunks of ``text``, one after the other."""
        first, *rest = chunks(text)
        return self.encode(first) + b"".join(map(self.__getitem__, rest))

    def joined_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The same for each of ``texts``.

        New chunks of many texts are encoded in sorted order, so that ``encode``
        meets those that begin alike in a row.
        """
        waiting: list[str] = []
        new: set[str] = set()
        for text in texts:
            waiting.append(text)
            new.update(chunk for chunk in chunks(text)[1:] if chunk not in self)
            if len(new) > self.limit // 3:
                self._learn(waiting, new)
                yield from map(self.joined, waiting)
                waiting, new = [], set()
        self._learn(waiting, new)
        yield from map(self.joined, waiting)

    def _learn(self, texts: list[str], new: set[str]) -> None:
        if len(self) + len(new) > self.limit:
            self.clear()
            new = {chunk for text in texts for chunk in chunks(text)[1:]}
        for chunk in sorted(chunk for chunk in new if len(chunk) < 100):
            self[chunk]


class FrequentChunks(ChunkCache):
    """A cache that holds only chunks met before, as most distinct ones never come again.

    ``met`` has a flag for each value of a short hash; a clash merely keeps a chunk too early.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 500_000):
        super().__init__(encode, limit)
        self.met = bytearray(1 << 22)

    def __missing__(self, chunk: str) -> bytes:
        place = hash(chunk) % len(self.met)
        if self.met[place]:
            return super().__missing__(chunk)
        self.met[place] = 1
        return self.encode(f" {chunk}")


_KEPT: dict[str, ChunkCache] = {}


def kept_by_worker(file: str, make: Callable[[], ChunkCache]) -> ChunkCache:
    """The cache for a vocabulary file, kept from task to task while a Python worker lives."""
    if file not in _KEPT:
        _KEPT.clear()
        _KEPT[file] = make()
    return _KEPT[file]


def merge(piece: bytes, rank: Callable[[bytes, bytes], int | None]) -> list[bytes]:
    """Merges neighbours in ``piece``, from single bytes on, always the pair of lowest rank first.

    Equal ranks merge from the left.
    """
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, rank)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    ranks = [NEVER if (r := rank(a, b)) is None else r for a, b in pairwise(parts)]
    while ranks and (lowest := min(ranks)) < NEVER:
        i = ranks.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del ranks[i]
        for k in (i - 1, i):
            if 0 <= k < len(ranks):
                ranks[k] = NEVER if (r := rank(parts[k], parts[k + 1])) is None else r
    return parts


def _merge_long(piece: bytes, rank: Callable[[bytes, bytes], int | None]) -> list[bytes]:
    """The same with a heap of ranked pairs, whose cost stays near linear."""
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    ranked = [
        (r, i, parts[i], parts[i + 1])
        for i in range(len(parts) - 1)
        if (r := rank(parts[i], parts[i + 1])) is not None
    ]
    heapify(ranked)
    while ranked:
        _, left, a, b = heappop(ranked)
        right = after[left]
        if parts[left] != a or right >= len(parts) or parts[right] != b:
            continue
        parts[left], parts[right] = a + b, None
        after[left] = after[right]
        if after[right] < len(parts):
            before[after[right]] = left
        for i, j in ((before[left], left), (left, after[left])):
            if i >= 0 and j < len(parts) and (r := rank(parts[i], parts[j])) is not None:
                heappush(ranked, (r, i, parts[i], parts[j]))
    return [part for part in parts if part is not None]
