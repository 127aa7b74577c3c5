"""Whitening against numpy over a few invented vectors."""

import numpy as np
import pytest

from rowsieve.llm.whitening import identity_error, learn_whitening, products, whiten

SCHEMA = "vec_id long, embedding array<double>, whitened string, vector int"
NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("high", [1, 2, 70, 2**40])
def test_products_are_exact(high):
    x = np.random.default_rng(1).integers(-high, high, (130, 5))
    assert (products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    plain = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) / 3
    plain[:, 4] = 0.25  # no variance, so five components
    plain[7:10] = plain[6]
    odd = [None, [], [1.0], [NAN] * 6, [INF] + [0.0] * 5, [None] * 6]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(plain)] + [(900 + i, v, None, None) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)

    found = learn_whitening(vectors, most=10)
    x = np.floor(64 * plain).astype(np.int64) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert found.n == 500 and found.sums == tuple(x.sum(axis=0)) and len(found.explained) == 5
    assert found.explained == pytest.approx(values[:5] / values.sum())

    out = {r.vec_id: r for r in whiten(vectors, found).collect()}
    assert sorted(out) == list(range(500))
    assert [int(out[i].deviation) for i in range(500)] == ((500 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    y = np.array([out[i].whitened for i in range(500)])
    assert np.abs(np.cov(y.T, bias=True) - np.eye(5)).max() < 1e-9
    assert identity_error(whiten(vectors, found)) < 1e-9
    direction = (x - x.mean(axis=0)).T @ y / 500 / np.sqrt(values[:5])
    assert covariance @ direction == pytest.approx(direction * values[:5], abs=1e-6 * values[0])


def test_vectors_without_variance(spark):
    assert learn_whitening(spark.createDataFrame([], SCHEMA)) is None
    assert whiten(spark.createDataFrame([], SCHEMA), None).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], "", 0)] * 3, SCHEMA)
    found = learn_whitening(same)
    assert found.n == 3 and [(r.deviation, r.whitened) for r in whiten(same, found).collect()] == [(0, [])] * 3
