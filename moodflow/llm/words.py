"""Words and word shingles of many texts at once, as flat numpy arrays.

Tasks that compare texts word by word spend most of their time finding and
naming words. The functions here do it for a whole slice of an Arrow column in
a few array operations: texts lie one after another in one byte array, and
words are ranges of it. Bytes of 0x80 and above (all non-ASCII letters in
UTF-8) are always word bytes, so no decoding is needed.

A word is named by a 64-bit hash that is the same in every process. Two
different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone. Arrays over a slice take about
#: 50 times as much in all.
SLICE_BYTES = 1 << 18

_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_POWER), -1, 1 << 64))


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    member = np.ones(256, dtype=bool)
    for low, high in ranges:
        member[low : high + 1] = False
    return member


#: Word bytes when words are separated by ASCII white space.
BETWEEN_SPACES = _byte_set((0x20, 0x20), (0x09, 0x0D))
#: Word bytes when every ASCII character other than a letter or digit separates words.
ALPHANUMERIC = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

#: Word bytes when everything in ASCII but letters separates words.
LETTERS = _byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """Words of several texts: byte ranges, and for each text the range of its words."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # text i has words first[i] to first[i + 1] - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CASED = mix(np.arange(1, 257, dtype=np.uint64) * _POWER)
_FOLDED = _CASED.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CASED[ord("a") : ord("z") + 1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_CACHED = {k: _powers(k, SLICE_BYTES + 1) for k in (_POWER, _INVERSE)}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    cached = _CACHED[base]
    return cached[:n] if n <= len(cached) else _powers(base, n)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: first row, text bytes, and the bounds of each text.

    A slice has `limit` bytes at most, or one text. A null counts as an empty text. No text is cut.
    """
    flat = column.cast(pa.large_string()).fill_null("")
    if not len(flat):
        return
    _, offsets, data = flat.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(flat):
        stop = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(flat))
        yield row, everything[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Longest runs of word bytes; a run ends where its text ends."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(start, end, np.searchsorted(start, bounds))


def hash_words(data: np.ndarray, words: Words, fold_case: bool = True) -> np.ndarray:
    """One hash for each word; A to Z count as lower-case unless `fold_case` is false."""
    letters = _FOLDED if fold_case else _CASED
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(letters[data] * _powers_of(_POWER, len(data)), out=total[1:])
    return mix((total[words.end] - total[words.start]) * _powers_of(_INVERSE, len(data) + 1)[words.start])


def hash_shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` consecutive words, and the range of each text's runs.

    A text with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), dtype=np.uint64)
    for step, power in enumerate(_powers(_POWER, width)):
        n = max(len(hashes) - step, 0)
        total[:n] += hashes[step:] * power * (at[:n] + step < last[:n])
    whole = (at + width <= last) | ((at == np.repeat(first[:-1], counts)) & (np.repeat(counts, counts) < width))
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(runs)])
