"""A small convolutional network over bytes that scores texts.

A text is read as overlapping chunks of 16 bytes, one every 8 bytes, to its end.
Learned filters are applied to every chunk; the largest value of each filter over
the whole text is kept, and these values are combined into one probability. The
network sees bytes only, so any language or markup will do, and its weights are a
few kilobytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm import words as W

STEP = 8
#: Labelled rows used for training at most, and their size; they are read by the Spark driver.
MAX_TRAINING_ROWS = 3000
MAX_TRAINING_BYTES = 64_000_000

_DIMENSIONS, _FILTERS = 8, 16


@dataclass
class ByteNetwork:
    """Weights: a vector for each byte, filters for both halves of a chunk, and the last layer."""

    letters: np.ndarray
    left: np.ndarray
    right: np.ndarray
    offset: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    _moments: dict = field(default_factory=dict, repr=False)

    @classmethod
    def untrained(cls, seed: int = 0) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        n = STEP * _DIMENSIONS
        return cls(
            draw.normal(0, 0.5, (256, _DIMENSIONS)).astype(np.float32),
            draw.normal(0, n**-0.5, (n, _FILTERS)).astype(np.float32),
            draw.normal(0, n**-0.5, (n, _FILTERS)).astype(np.float32),
            np.zeros(_FILTERS, np.float32),
            draw.normal(0, 0.1, _FILTERS).astype(np.float32),
            np.zeros(1, np.float32),
        )

    def _filter(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-padded bytes in rows of `STEP`, the first row of each text, and filter values.

        Chunk i is row i and row i + 1. A text of n bytes has ceil(n / STEP) chunks.
        """
        sizes = np.diff(bounds)
        rows = -(-sizes // STEP) + 1
        first = np.cumsum(rows) - rows
        padded = np.zeros((int(rows.sum()), STEP), dtype=np.uint8)
        padded.ravel()[np.repeat(first * STEP - bounds[:-1], sizes) + np.arange(len(data))] = data
        vectors = self.letters[padded].reshape(len(padded), -1)
        return padded, first, (vectors @ self.left)[:-1] + (vectors @ self.right)[1:] + self.offset

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probabilities for texts that lie one after another in `data`."""
        pooled = np.zeros((len(bounds) - 1, _FILTERS), dtype=np.float32)
        some = np.flatnonzero(np.diff(bounds))
        if len(some):
            _, first, values = self._filter(data, bounds)
            chunks = np.diff(bounds)[some] // -STEP * -1
            ranges = np.stack([first[some], first[some] + chunks], axis=1).ravel()
            values = np.concatenate([values, np.zeros((1, _FILTERS), np.float32)])
            pooled[some] = np.maximum(np.maximum.reduceat(values, ranges)[::2], 0)
        return 1 / (1 + np.exp(-(pooled @ self.output + self.bias)))

    def learn(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray, rate: float) -> None:
        """One step of gradient descent (Adam) on the weighted cross entropy of some texts."""
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        padded, first, values = self._filter(np.frombuffer(b"".join(texts), np.uint8), bounds)
        ends = np.append(first[1:], len(padded)) - 1
        best = np.stack([a + values[a:b].argmax(axis=0) for a, b in zip(first, ends, strict=True)])
        pooled = np.maximum(np.take_along_axis(values, best, axis=0), 0)
        error = (1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - labels) * weights / len(texts)
        back = np.outer(error, self.output) * (pooled > 0)
        chunk = np.concatenate([padded[best], padded[best + 1]], axis=2)
        seen = self.letters[chunk].reshape(*best.shape, -1)
        slopes = np.einsum("tf,tfk->kf", back, seen)
        both = np.concatenate([self.left, self.right])
        letters = np.zeros_like(self.letters)
        np.add.at(letters, chunk, (back[:, :, None] * both.T).reshape(*chunk.shape, _DIMENSIONS))
        half = STEP * _DIMENSIONS
        for name, slope in (
            ("letters", letters), ("left", slopes[:half]), ("right", slopes[half:]),
            ("offset", back.sum(axis=0)), ("output", error @ pooled), ("bias", error.sum(keepdims=True)),
        ):
            self._descend(name, slope, rate)

    def _descend(self, name: str, slope: np.ndarray, rate: float) -> None:
        mean, square, n = self._moments.get(name, (0.0, 0.0, 0))
        mean, square, n = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2, n + 1
        self._moments[name] = mean, square, n
        change = rate * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
        setattr(self, name, (getattr(self, name) - change).astype(np.float32))


def fit(texts: list[bytes], labels: np.ndarray, rounds: int = 20, batch: int = 32, seed: int = 0) -> ByteNetwork:
    """Train on whole texts; empty ones are left out. The same input gives the same network.

    Both labels weigh the same in all, however rare one is.
    """
    network = ByteNetwork.untrained(seed)
    usable = np.array([i for i, text in enumerate(texts) if text], dtype=np.int64)
    draw = np.random.default_rng(seed)
    share = labels[usable].mean() if len(usable) else 0.5
    weights = np.where(labels == 1, 0.5 / max(share, 0.01), 0.5 / max(1 - share, 0.01)).astype(np.float32)
    for step in range(rounds):
        for some in np.array_split(draw.permutation(usable), max(1, len(usable) // batch)) if len(usable) else ():
            network.learn([texts[i] for i in some], labels[some], weights[some], rate=0.01 * (1 - step / rounds))
    return network


def train_quality_network(
    labelled: DataFrame, text_column: str = "text", label_column: str = "label",
    max_rows: int = MAX_TRAINING_ROWS, max_bytes: int = MAX_TRAINING_BYTES,
) -> ByteNetwork:
    """Train on at most `max_rows` labelled rows of `max_bytes` in all, chosen by a hash of the text.

    Rows with a null text or label are left out, and so are texts that alone take more
    than a sixteenth of the bytes. Without any labelled row the network is untrained
    and its scores mean nothing.
    """
    rows = labelled.select(text_column, F.col(label_column).cast("int")).dropna()
    size = F.octet_length(text_column)
    order = F.xxhash64(F.lit("training"), F.col(text_column))
    usable = rows.where(size <= max_bytes // 16)
    sizes = usable.select(order.alias("order"), size.alias("size")).orderBy("order").limit(max_rows).collect()
    fitting = int((np.cumsum([row.size for row in sizes]) <= max_bytes).sum())
    found = usable.orderBy(order).limit(fitting).collect()
    return fit([text.encode() for text, _ in found], np.array([label for _, label in found], dtype=np.float32))


def network_score(text: Column, network: ByteNetwork) -> Column:
    """The probability of label 1 for each whole text; null counts as empty, and an empty text has a score too."""

    def score(texts: pa.Array) -> pa.Array:
        parts = [network.score(data, bounds) for _, data, bounds in W.slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    network._moments.clear()
    return F.arrow_udf(score, "double")(text)
