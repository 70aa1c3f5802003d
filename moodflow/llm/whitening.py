"""Whiten embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

Vectors become whole numbers first, so that sums and deviations are exact. The matrix X
of centred vectors stays on the executors, in packed blocks. Each step is one pass over
it that multiplies by a vector, Xv, and the product by the transpose, Xᵀ(Xv). The driver
holds a few vectors of the embeddings' length for each step and the small bidiagonal
matrix, whose singular values and vectors are those of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Bytes of a packed block of centred vectors.
BLOCK_BYTES = 4 << 20
#: A direction counts as one without variance below this part of the largest deviation.
NO_VARIANCE = 1e-10


class Components(NamedTuple):
    """Centre and principal components of a set of vectors; see `fit_components`."""

    n: int
    sums: list[int]
    vectors: np.ndarray  # one column for each component
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(vector: Column) -> Column:
    """floor(64 c) + 1000000 for each entry c; null for a vector with a null or non-finite entry."""
    entry = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entry, lambda c: F.floor(c * 64) + 1_000_000))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _total(rows: DataFrame, column: str, function: Callable[[pa.Array], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of `function`, a fixed number of values, over all batches of a column.

    Each task returns one row; Spark adds these up position by position.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [function(batch.column(0)) for batch in batches if batch.num_rows]
        if parts:
            yield pa.record_batch([pa.array([sum(parts)])], ["part"])

    parts = rows.select(column).mapInArrow(add, f"part array<{kind}>")
    sums = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(sums)])


def bidiagonalise(
    product: Callable[[np.ndarray, np.ndarray], np.ndarray], dimensions: int, wanted: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors (columns) of a matrix X, largest first.

    ``product(w, U)`` returns, for t = Xw, the values t·t, (XU)ᵀt and Xᵀt in a row. Left
    vectors are as long as X has rows, so they are kept as the combinations U of columns that give
    them. Both sides are fully reorthogonalised. The process ends when `wanted` singular
    vectors no longer change, or with all `dimensions`.
    """
    draw = np.random.default_rng(seed)
    right, left, back = (np.zeros((dimensions, 0)) for _ in range(3))

    def outside(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - right @ (right.T @ vector)
        return vector

    v, w, beta, scale = draw.normal(size=dimensions), np.zeros(dimensions), 0.0, 0.0
    v /= np.linalg.norm(v)
    diagonal, above = [], []
    for step in range(1, dimensions + 1):
        right = np.column_stack([right, v])
        w = v - beta * w
        found = product(w, left)
        overlap, t = found[1:step], found[step:]
        w, t = w - left @ overlap, t - back @ overlap
        alpha = np.sqrt(max(found[0] - overlap @ overlap, 0))
        scale = max(scale, alpha)
        if alpha <= NO_VARIANCE * scale:
            alpha, w, t = 0.0, w * 0, t * 0
        else:
            w, t = w / alpha, t / alpha
        left, back = np.column_stack([left, w]), np.column_stack([back, t])
        diagonal.append(alpha)
        rest = outside(t - alpha * v)
        beta = np.linalg.norm(rest)
        scale = max(scale, beta)
        small = np.diag(diagonal) + np.diag(above, 1)
        ends, values, turned = np.linalg.svd(small)
        if step >= wanted and np.all(beta * np.abs(ends[-1, :wanted]) <= 1e-15 * scale) and beta > NO_VARIANCE * scale:
            break
        if beta <= NO_VARIANCE * scale:  # all that these vectors reach is found: go on with a new one
            rest, beta = outside(draw.normal(size=dimensions)), 0.0
        above.append(beta)
        v = rest / np.linalg.norm(rest) if step < dimensions else rest
    return values, right @ turned.T


def fit_components(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Components | None:
    """Principal components of an array<long> column whose arrays are equally long and without nulls.

    Variances have the divisor n. At most `components` are returned, fewer where fewer
    directions have any variance; None without rows. identity_error is the largest entry by which the
    covariance of the whitened vectors differs from the identity matrix.
    """
    first = vectors.select(column).first()
    if first is None:
        return None
    size = len(first[0])
    exact = _total(vectors, column, lambda x: np.append(_matrix(x, size).sum(axis=0), len(x)), "long")
    sums, n = [int(value) for value in exact[:-1]], int(exact[-1])
    centre = np.array(sums, dtype=np.int64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(BLOCK_BYTES // (8 * size), 1)
        for batch in batches:
            centred = (_matrix(batch.column(0), size) * n - centre) / n
            yield pa.record_batch([pa.array([centred[i : i + rows].tobytes() for i in range(0, len(centred), rows)], pa.binary())], ["block"])

    blocks = vectors.select(column).mapInArrow(pack, "block binary").checkpoint()

    def over_blocks(function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def add(column: pa.Array) -> np.ndarray:
            return sum(function(np.frombuffer(block.as_py(), np.float64).reshape(-1, size)) for block in column)

        return _total(blocks, "block", add) / n

    def product(w: np.ndarray, left: np.ndarray) -> np.ndarray:
        def multiply(x: np.ndarray) -> np.ndarray:
            t = x @ w
            return np.concatenate([[t @ t], (x @ left).T @ t, x.T @ t])

        return over_blocks(multiply)

    values, directions = bidiagonalise(product, size, min(components, size))
    kept = [i for i, value in enumerate(values[:components]) if value > NO_VARIANCE * values[0]]
    variances, directions = values[kept] ** 2, directions[:, kept]
    whiten = directions / np.sqrt(variances)
    check = over_blocks(lambda x: np.append((x @ whiten).T @ (x @ whiten), (x * x).sum()))
    error = np.abs(check[:-1].reshape(len(kept), -1) - np.eye(len(kept))).max() if kept else 0.0
    return Components(n, sums, directions, variances, variances / check[-1] if kept else variances, float(error))


def _deviations(offsets: np.ndarray) -> pa.Array:
    """Sums of squares of each row of whole numbers, exact at any size."""
    if len(offsets) and float(np.abs(offsets).max()) ** 2 * offsets.shape[1] >= 2**62:
        exact = (offsets.astype(object) ** 2).sum(axis=1)
        return pa.array([Decimal(value) for value in exact], pa.decimal128(38, 0))
    return pa.array((offsets**2).sum(axis=1)).cast(pa.decimal128(38, 0))


def whiten_embeddings(
    embeddings: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Project every embedding on the principal components of all, scaled to a variance of 1.

    One row for each embedding and component, numbered from 1 by falling variance: id column, component,
    n (embeddings fitted), deviation (the sum of squares of n x - sum(x) for the whole numbers x of
    `whole_numbers`, decimal), whitened, explained (share of the whole variance) and identity_error.

    Null vectors and those with null or non-finite entries are left out; so are vectors
    that have not the most frequent length (of equally frequent ones the largest). Repeated rows
    count each time. Directions without variance are no components, so equal vectors give no rows.
    """
    rows = embeddings.select(F.col(id_column), whole_numbers(F.col(vector)).alias("x")).where("size(x) > 0")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("x") == (length.length if length else 0))
    fitted = fit_components(rows, "x", components)
    n, sums, vectors, variances, explained, error = fitted or Components(0, [0], np.zeros((1, 0)), np.zeros(0), np.zeros(0), 0.0)
    centre, scaled = np.array(sums, dtype=np.int64), vectors / np.sqrt(variances)

    def project(column: pa.Array) -> pa.Array:
        offsets = _matrix(column, len(centre)) * n - centre
        whitened = (offsets / n) @ scaled
        bounds = pa.array(np.arange(len(whitened) + 1) * whitened.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [_deviations(offsets), pa.ListArray.from_arrays(bounds, pa.array(whitened.ravel()))], ["deviation", "whitened"]
        )

    found = rows.select(id_column, F.arrow_udf(project, "deviation decimal(38,0), whitened array<double>")("x").alias("found"))
    single = found.select(id_column, F.col("found.deviation").alias("deviation"), F.posexplode("found.whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(share)) for share in explained]).cast("array<double>")
    return single.select(
        id_column, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
