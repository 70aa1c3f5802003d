"""An FM-index over the words of a shard of texts.

The index holds the Burrows-Wheeler transform of a sequence of symbols in a
wavelet matrix, which tells how often a symbol occurs before a row, and the text
position of every row that starts a segment or falls on a multiple of `SAMPLE`.
Phrases are found by backward search, all at once.

Symbol 0 ends a segment. No phrase holds it, so its copies are ranked in text
order and no suffix has to be compared beyond its own segment.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexical order, by prefix doubling.

    Each round sorts only those suffixes whose order is still open.
    """
    n = len(symbols)
    names = symbols.astype(np.int64)
    ends = np.flatnonzero(symbols == 0)
    names[ends] = np.arange(len(ends)) - len(ends)
    order = np.argsort(names, kind="stable")
    sorted_names = names[order]
    leads = np.flatnonzero(np.diff(sorted_names, prepend=sorted_names[0] - 1 if n else 0))
    sizes = np.diff(np.append(leads, n))
    rank = np.zeros(n, dtype=np.int64)
    rank[order] = np.repeat(leads, sizes)
    rows = np.flatnonzero(np.repeat(sizes > 1, sizes))
    step = 1
    while len(rows):
        at = order[rows]
        key = rank[at] * n + rank[at + step]
        turn = np.argsort(key)
        at, key = at[turn], key[turn]
        order[rows] = at
        leads = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
        sizes = np.diff(np.append(leads, len(key)))
        rank[at] = np.repeat(rows[leads], sizes)
        rows = rows[np.repeat(sizes > 1, sizes)]
        step *= 2
    return order


class FMIndex:
    """Index of a sequence of symbols 0 to n_symbols - 1 that ends in 0."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_order(symbols)
        before = symbols[order - 1]  # the row of position 0 sees the last symbol, an end
        counts = np.bincount(symbols, minlength=n_symbols)
        self.first_row = np.concatenate([[0], np.cumsum(counts)])
        self.levels = []
        self.start = np.zeros(n_symbols, dtype=np.int64)
        codes = np.arange(n_symbols)
        column = before
        for bit in reversed(range(max(int(n_symbols - 1).bit_length(), 1))):
            ones = (column >> bit) & 1
            zeros_before = np.concatenate([[0], np.cumsum(1 - ones)]).astype(np.int32)
            self.levels.append((bit, zeros_before))
            self.start = self._down(zeros_before, (codes >> bit) & 1, self.start)
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.samples_before = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = order[sampled]
        self.before = before

    @staticmethod
    def _down(zeros_before: np.ndarray, bit: np.ndarray, row: np.ndarray) -> np.ndarray:
        zeros = zeros_before[row]
        return np.where(bit == 1, zeros_before[-1] + row - zeros, zeros)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before the given row."""
        at = row
        for bit, zeros_before in self.levels:
            at = self._down(zeros_before, (symbol >> bit) & 1, at)
        return at - self.start[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges (low, high) of the suffixes that start with each phrase.

        One phrase a row, aligned to the right; cells of -1 on the left are no part of it.
        """
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.first_row[-1])
        open_ = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            open_ = open_[(symbol[open_] >= 0) & (low[open_] < high[open_])]
            wanted = symbol[open_]
            low[open_] = self.first_row[wanted] + self.rank(wanted, low[open_])
            high[open_] = self.first_row[wanted] + self.rank(wanted, high[open_])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: step to the preceding symbol until a sampled row is met."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        open_ = np.arange(len(rows))
        while True:
            at = rows[open_]
            open_ = open_[self.samples_before[at + 1] == self.samples_before[at]]
            if not len(open_):
                return self.samples[self.samples_before[rows]] + steps
            symbol = self.before[rows[open_]]
            rows[open_] = self.first_row[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
