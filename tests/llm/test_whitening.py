"""Principal components equal those of a plain eigendecomposition."""

import numpy as np
import pytest

from moodflow.llm import whitening as E

SCHEMA = "component string, vec_id long, embedding array<float>"


def test_bidiagonalisation_of_small_matrices():
    draw = np.random.default_rng(3)
    full = draw.normal(size=(50, 8)) * [9, 5, 5, 3, 1, 0.1, 0.01, 0.001]
    turned = np.linalg.qr(draw.normal(size=(8, 8)))[0]
    for x in (full, full @ turned, full * [1, 1, 0, 1, 0, 1, 1, 0], np.zeros((4, 8)), np.ones((3, 8)), np.eye(8)):

        def product(w, left, x=x):
            t = x @ w
            return np.concatenate([[t @ t], (x @ left).T @ t, x.T @ t])

        values, vectors = E.bidiagonalise(product, 8, 8)
        expected = np.linalg.svd(x, compute_uv=True)[1]
        assert np.allclose(values[: len(expected)], expected, atol=1e-13 * max(expected[0], 1))
        assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-13)
        assert np.allclose(np.linalg.norm(x @ vectors, axis=0), values, atol=1e-12 * max(expected[0], 1))


def test_ends_early_when_few_components_are_wanted():
    draw, calls = np.random.default_rng(5), []
    x = draw.normal(size=(300, 120)) * 0.5 ** np.arange(120)

    def product(w, left):
        calls.append(1)
        t = x @ w
        return np.concatenate([[t @ t], (x @ left).T @ t, x.T @ t])

    values, _ = E.bidiagonalise(product, 120, 3)
    assert len(calls) < 60 and np.allclose(values[:3], np.linalg.svd(x)[1][:3], rtol=1e-12)


def test_whitened_rows(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(200, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    rows = [("clash", i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[0], rows[0], ("a", None, rows[1][2])]
    odd = [
        ("a", 900, None), ("a", 901, []), ("a", 902, [1.0] * 5 + [None]), ("a", 903, [float("nan")] * 6),
        ("a", 904, [float("inf")] * 6), ("a", 905, [1.0, 2.0]),
    ]
    found = E.whiten_embeddings(spark.createDataFrame(rows + odd, SCHEMA), components=4).collect()
    x = np.floor(64 * np.array([v for _, _, v in rows])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    assert len(found) == 4 * n and {r.n for r in found} == {n}
    by_row = {(r.vec_id, r.component): r for r in found}
    for i in range(200):
        for component in range(1, 5):
            row = by_row[i, component]
            expected = centred[i] @ directions[:, component - 1] / np.sqrt(variances[component - 1])
            assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-9)
            assert int(row.deviation) == ((n * x[i] - sums) ** 2).sum()
            assert row.explained == pytest.approx(variances[component - 1] / variances.sum(), rel=1e-10)
    assert max(r.identity_error for r in found) < 1e-10


def test_exact_deviations_beyond_64_bits():
    offsets = np.array([[2**40, 3], [1, 2]])
    assert [int(v) for v in E._deviations(offsets).to_pylist()] == [2**80 + 9, 5]


@pytest.mark.parametrize("rows", [[], [("a", 1, None)], [("a", 1, [1.0, 2.0])], [("a", i, [0.5, 0.5]) for i in range(5)]])
def test_no_variance_gives_no_rows(spark, rows):
    assert E.whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect() == []
