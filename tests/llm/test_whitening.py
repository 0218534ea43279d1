"""Whitening against numpy's eigenvectors and exact fractions."""

from fractions import Fraction

import numpy as np
import pytest

from recordflow.llm import exact_spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def exact_polynomial(matrix):
    """det(x - matrix) by the Faddeev-LeVerrier recursion on fractions."""
    size = len(matrix)
    m, found = np.zeros((size, size), object), [1]
    for k in range(1, size + 1):
        m = matrix.dot(m) + found[-1] * np.eye(size, dtype=int).astype(object)
        found.append(-Fraction(int(np.trace(matrix.dot(m))), k))
    return [int(c) for c in reversed(found)]


def test_polynomial_of_made_up_matrices():
    rng = np.random.default_rng(0)
    for size, rank in ((1, 1), (2, 1), (5, 5), (8, 3)):
        a = rng.integers(-900, 900, (rank, size)).astype(object)
        scatter = a.T.dot(a)
        primes = exact_spectrum.primes_for(int(np.trace(scatter)), size)
        found = exact_spectrum.combine(primes, np.array([exact_spectrum.polynomial_modulo(scatter, p) for p in primes]))
        assert found == exact_polynomial(scatter)
        assert exact_spectrum.roots_above(found, 0, 0) == rank


def test_matches_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 3).astype(np.float32)
    odd = [None, [], [1.0], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12]
    rows = table(spark, vectors.tolist() + odd)
    model = whitening.fit(rows, "embedding", components=5)
    x = np.floor(64 * vectors.astype(float)).astype(np.int64)
    assert (model.n, model.sums) == (400, x.sum(0).tolist())
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs((model.directions * axes.T[::-1][:5]).sum(1)), 1, atol=1e-9)
    assert whitening.identity_error(rows, "embedding", model) < 1e-9

    found = {r["vec_id"]: r for r in whitening.whiten(rows, "vec_id", "embedding", model).collect()}
    assert sorted(found) == list(range(400))
    centred = (x - x.mean(0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs([found[i]["whitened"] for i in range(400)]), np.abs(centred), atol=1e-7)
    assert [found[i]["deviation"] for i in range(400)] == ((400 * x - x.sum(0)) ** 2).sum(1).tolist()


def test_repeated_and_missing_variance(spark):
    axes = np.eye(4)[:3] * 5  # three equal variances along with a constant dimension
    rows = table(spark, [*axes.tolist(), *(-axes).tolist()] * 2)
    model = whitening.fit(rows, "embedding")
    assert model.explained == pytest.approx([1 / 3] * 3)
    assert whitening.identity_error(rows, "embedding", model) < 1e-12


def test_large_entries_are_summed_exactly(spark):
    vectors = [[2.0**40, 1.0], [-(2.0**40), 2.0], [2.0**41, -5.0], [3.0, 2.0**30]]
    model = whitening.fit(table(spark, vectors), "embedding")
    x = np.array([[int(64 * c) for c in v] for v in vectors], object)
    scatter = 4 * x.T.dot(x) - np.outer(x.sum(0), x.sum(0))
    assert model.trace == np.trace(scatter)
    deviations = [r["deviation"] for r in whitening.whiten(table(spark, vectors), "vec_id", "embedding", model).collect()]
    assert deviations == [None] * 4


def test_without_usable_vectors(spark):
    assert whitening.fit(table(spark, [None, []]), "embedding") is None
    model = whitening.fit(table(spark, [[1.0, 2.0]] * 3), "embedding")
    assert len(model.roots) == 0
    assert whitening.identity_error(table(spark, [[1.0, 2.0]] * 3), "embedding", model) == 0
    assert [r["whitened"] for r in whitening.whiten(table(spark, [[1.0, 2.0]]), "vec_id", "embedding", model).collect()] == [[]]
