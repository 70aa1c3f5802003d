"""Byte-level BPE: encode texts to token ids and decode ids back to bytes.

A text is cut by a split pattern and each piece is encoded by itself. A piece is
encoded as a tree: halves are encoded recursively down to short leaves, and
neighbours are joined. A join re-encodes a window around the boundary and widens
it until the tokens outside are certain to stay as they are.

When they are certain: merging takes the pair of lowest rank, leftmost first. As
long as no merge crosses a boundary between tokens a and b, both sides evolve as
if alone. The first merge that crosses it would therefore also happen when a + b
is encoded alone. So a row of tokens is the encoding of its bytes if and only if
every two neighbours are the encoding of theirs, and a join has to check only
the two edges of its window.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from array import array
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of a leaf of the tree; a longer piece has at most this many levels of joins.
LEAF_BYTES = 6
LEVELS = 3
#: From so many bytes on, the pair to merge next comes from a heap.
HEAP_BYTES = 100
#: Pieces whose tokens a task remembers, and the longest of them: together about 40 MB.
REMEMBERED_PIECES = 100_000
REMEMBERED_LENGTH = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file: lines of base64 bytes, a space, the rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _Memory(dict):
    """Results of a function by argument, forgotten all at once when there are `limit` of them.

    Results for long arguments are not kept.
    """

    def __init__(self, function: Callable, limit: int):
        super().__init__()
        self._function, self._limit = function, limit

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= self._limit:
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encodes and decodes with one set of ranks and one split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED_PIECES):
        self._ranks = ranks
        self._bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._pieces = regex.compile(pattern)
        self._memories = [_Memory(f, remembered) for f in (self._merge_pairs, self._stay_apart, self._pack)]
        self._merge, self._apart = self._memories[0].__getitem__, self._memories[1]
        # Packed ids take a fraction of the memory of lists, and the garbage collector skips them.
        self._packed = self._memories[2].__getitem__

    def forget(self) -> None:
        """Free the memory of results."""
        for memory in self._memories:
            memory.clear()

    def encode(self, text: str) -> bytes:
        """The token ids, packed as 32-bit integers."""
        return b"".join(map(self._packed, self._pieces.findall(text)))

    def decode(self, ids: Sequence[int]) -> bytes:
        """Bytes of the tokens, concatenated up a tree of halves."""
        if len(ids) <= 1024:
            return b"".join(map(self._bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _pack(self, piece: str) -> bytes:
        data = piece.encode()
        return array("i", self._tree(data, max(LEAF_BYTES, len(data) >> LEVELS))).tobytes()

    def _tree(self, piece: bytes, leaf: int) -> tuple[int, ...]:
        if len(piece) <= leaf:
            return self._merge(piece)
        middle = len(piece) // 2
        return self._join(self._tree(piece[:middle], leaf), self._tree(piece[middle:], leaf))

    def _merge_pairs(self, piece: bytes) -> tuple[int, ...]:
        """Merge the neighbours of lowest rank, leftmost first, until no pair is a token."""
        if piece in self._ranks:
            return (self._ranks[piece],)
        if len(piece) >= HEAP_BYTES:
            return self._merge_long(piece)
        rank_of, none = self._ranks.get, len(self._bytes)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks = [rank_of(a + b, none) for a, b in itertools.pairwise(parts)]
        while ranks and (lowest := min(ranks)) < none:
            at = ranks.index(lowest)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] + parts[at + 1], none)
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + parts[at], none)
        return tuple(map(self._ranks.__getitem__, parts))

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same for a long piece: pairs wait in a heap, so time grows with n log n."""
        size = len(piece)
        end = list(range(1, size + 1))  # where the part that starts here ends; 0 if none starts here
        before = list(range(-1, size))  # where the part before the one that starts here starts
        waiting: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            if end[start] < size:
                rank = self._ranks.get(piece[start : end[end[start]]])
                if rank is not None:
                    heapq.heappush(waiting, (rank, start, end[end[start]]))

        for start in range(size):
            offer(start)
        while waiting:
            _, start, stop = heapq.heappop(waiting)
            middle = end[start]
            if 0 < middle < stop and end[middle] == stop:  # else one of the two has changed since
                end[start], end[middle], before[stop] = stop, 0, start
                offer(start)
                if start:
                    offer(before[start])
        starts = [start for start in range(size) if end[start]]
        return tuple(self._ranks[piece[start : end[start]]] for start in starts)

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring tokens are the encoding of their bytes."""
        return self._merge(self.decode(pair)) == pair

    def _join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        if not left or not right or self._apart[left[-1], right[0]]:
            return left + right
        n_left = n_right = 1
        while True:
            a, b = left[: len(left) - n_left], right[n_right:]
            window = self._merge(self.decode(left[len(left) - n_left :] + right[:n_right]))
            left_stable = not a or self._apart[a[-1], window[0]]
            right_stable = not b or self._apart[window[-1], b[0]]
            if left_stable and right_stable:
                return a + window + b
            n_left = n_left if left_stable else min(2 * n_left, len(left))
            n_right = n_right if right_stable else min(2 * n_right, len(right))


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary to the executors. Its size is that of the file (about 1 MB), whatever the corpus."""
    return spark.sparkContext.broadcast(read_ranks(path))


def _encode_all(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    rows = [encoder.encode(value.as_py() or "") for value in texts]
    bounds = np.cumsum([0, *map(len, rows)]) // 4
    ids = np.frombuffer(b"".join(rows), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))


def _decode_all(encoder: Encoder, rows: pa.Array) -> pa.Array:
    return pa.array((encoder.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in rows), pa.binary())


def _in_tasks(work: Callable[[Encoder, pa.Array], pa.Array], returns: str, column: Column, ranks: Broadcast) -> Column:
    """Apply `work` to a column. Each task has an encoder of its own, whose memory is free when the task ends."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks.value)
        try:
            for batch in batches:
                yield work(encoder, batch)
        finally:
            encoder.forget()

    return F.arrow_udf(run, returns)(column)


def encode_text(text: Column, ranks: Broadcast) -> Column:
    """Token ids (array of int) of each text; null and empty texts have none."""
    return _in_tasks(_encode_all, "array<int>", text, ranks)


def decode_ids(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that token ids stand for; null and empty arrays give no bytes."""
    return _in_tasks(_decode_all, "binary", ids, ranks)


def round_trip(text: Column, ranks: Broadcast) -> Column:
    """Each text encoded and decoded again: a struct of `ids` and `bytes`.

    The same as `encode_text` and then `decode_ids`, but a task needs only one
    Python worker and sends the ids once.
    """

    def both(encoder: Encoder, texts: pa.Array) -> pa.Array:
        ids = _encode_all(encoder, texts)
        return pa.StructArray.from_arrays([ids, _decode_all(encoder, ids)], ["ids", "bytes"])

    return _in_tasks(both, "ids array<int>, bytes binary", text, ranks)
