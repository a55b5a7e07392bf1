"""Whitening against a direct eigenvalue solution."""

import numpy as np
import pytest

from marquee.llm.whitening import leading_pairs, whiten
from marquee.session import Stages

SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "other", 0) for i, v in enumerate(vectors)], SCHEMA)


def _whitened(spark, vectors, **options):
    return whiten(_table(spark, vectors), Stages(spark, "test"), **options).toPandas()


@pytest.mark.parametrize("values", [
    [9, 8.99, 8.98, 8.97, 3, 2, 1] + [0.5] * 60,   # close together
    [5, 5, 5, 5, 5, 1, 1, 0],                       # equal
    [7, 3, 0, 0, 0, 0],                             # fewer directions than asked for
    [2, 1]])
def test_leading_pairs(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((size, size)))[0]
    matrix = turn * np.array(values) @ turn.T
    found, vectors = leading_pairs(lambda x: matrix @ x, size, 4)
    wanted = sorted(values, reverse=True)[:4]
    assert np.allclose(found, wanted, rtol=0, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12


def test_equals_direct_solution_over_distinct_vectors(spark):
    rng = np.random.default_rng(1)
    made = (rng.standard_normal((300, 8)) * np.arange(8, 0, -1) + 3).astype(np.float32)
    vectors = [list(map(float, v)) for v in made] + [list(map(float, made[0]))] * 50
    odd = [None, [None] * 8, [float("nan")] + [0.0] * 7, [float("inf")] + [0.0] * 7]
    got = _whitened(spark, vectors + odd)
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    covariance = (fitted - sums / n).T @ (fitted - sums / n) / n
    values, turn = np.linalg.eigh(covariance)
    values, turn = values[::-1][:4], turn[:, ::-1][:, :4]
    expected = (x - sums / n) @ (turn / np.sqrt(values))
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(350)) and list(table.columns) == [1, 2, 3, 4]
    signs = np.sign((table.to_numpy() * expected).sum(axis=0))
    assert np.allclose(table.to_numpy() * signs, expected, atol=1e-9)
    assert set(got.n) == {n}
    assert list(got[got.component == 1].sort_values("vec_id").deviation) == list(((n * x - sums)**2).sum(axis=1))
    shares = got.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, values / np.trace(covariance), rtol=1e-10)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-10


@pytest.mark.parametrize("vectors, rows", [
    ([], 0), ([None], 0), ([[]], 0),
    ([[1.0, 2.0]] * 3, 0),                  # no variance
    ([[0.0, 1.0], [2.0, 1.0], [4.0]], 6)])  # the last one is filled up with zero
def test_odd_tables(spark, vectors, rows):
    got = whiten(_table(spark, vectors), Stages(spark, "test"))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert got.count() == rows


def test_single_direction(spark):
    got = _whitened(spark, [[0.0, 1.0], [2.0, 1.0]])
    assert sorted(got.whitened.round(12)) == [-1, 1] and set(got.component) == {1} and got.explained[0] == pytest.approx(1)
