"""Embedding whitening on vectors that the tests make up, against a full eigendecomposition."""
import math

import numpy as np
import pytest

from ordermill.llm.whitening import whiten

COLUMNS = "vec_id long, embedding array<float>, x string, n string"  # x, n: names that the operator uses itself


def _check(spark, vectors, expected=4):
    """Whitens made-up ``vectors`` and compares everything with numpy."""
    rows = whiten(spark.createDataFrame([(i, v, "x", "n") for i, v in enumerate(vectors)], COLUMNS)).collect()
    usable = {i: v for i, v in enumerate(vectors) if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    width = max(map(len, usable.values()))
    steps = {i: [math.floor(256 * float(np.float32(c))) for c in v] + [0] * (width - len(v)) for i, v in usable.items()}
    fit = np.array(sorted(set(map(tuple, steps.values()))), object)
    n, sums = len(fit), fit.sum(axis=0)
    assert sorted(r.vec_id for r in rows) == sorted(usable)
    assert all(r.n == n and int(r.deviation) == sum((n * c - s)**2 for c, s in zip(steps[r.vec_id], sums)) for r in rows)
    centred = (fit - sums / n).astype(float)
    sizes, vectors = np.linalg.eigh(centred.T @ centred / n)
    sizes = sizes[::-1][:expected]
    assert all(len(r.whitened) == len(r.explained) == expected for r in rows)
    if expected:
        assert np.allclose(rows[0].explained, sizes / np.trace(centred.T @ centred / n), rtol=1e-10)
        assert rows[0].identity_error < 1e-10
        own = {tuple(steps[r.vec_id]): r.whitened for r in rows}
        whitened = np.array([own[tuple(x)] for x in fit])
        assert np.allclose(whitened.T @ whitened / n, np.eye(expected), atol=1e-10)
        # Each component is an eigenvector: the covariance only stretches it.
        directions = centred.T @ whitened / n / np.sqrt(sizes)
        assert np.allclose(centred.T @ (centred @ directions) / n, directions * sizes, atol=1e-9 * sizes[0])


def test_matches_an_eigendecomposition_with_odd_rows(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 24)) * np.linspace(2, 0.1, 24)).astype(np.float32).tolist()
    vectors += [vectors[7], vectors[7], None, [None] * 24, [math.nan] * 24, [math.inf] + [0.0] * 23, [0.5], [], [90000.0] + [0.0] * 23]
    _check(spark, vectors)


def test_equal_variances_are_all_found(spark):
    vectors = [[s * (3.0 if i < 4 else 1.0) * (i == j) for j in range(12)] for i in range(12) for s in (1, -1)]
    _check(spark, vectors)


@pytest.mark.parametrize("vectors,expected", [
    ([[1.0, 2.0], [1.0, 2.0]], 0), ([[0.0, 0.0, 1.0], [1.0, 0.0, 1.0], [2.0, 0.0, 1.0]], 1), ([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]], 2)])
def test_flat_directions_are_left_out(spark, vectors, expected):
    _check(spark, vectors, expected)


def test_tables_without_vectors(spark):
    assert whiten(spark.createDataFrame([], COLUMNS)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, "", "")], COLUMNS)).count() == 0
    assert [(r.whitened, r.n) for r in whiten(spark.createDataFrame([(1, [], "", "")], COLUMNS)).collect()] == [([], 1)]
