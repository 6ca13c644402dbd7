"""Whitening against plain integer arithmetic and NumPy."""

import math

import numpy as np
import pytest

from vectorloom.llm.whitening import COMPONENTS, cross_products, whitened_vectors
from vectorloom.session import read_table


@pytest.mark.parametrize("span", [1, 2**11, 2**50])
def test_cross_products(span):
    rows = np.random.default_rng(span).integers(-span, span, (131, 5)) + 100_000
    plain = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in rows.T] for x in rows.T]
    assert cross_products(rows).tolist() == plain


def check(rows, found):
    """Compares whitened rows with those of the vectors ``rows`` (id, vector)."""
    x = np.array([[math.floor(1024 * float(c)) + 100_000 for c in v] for _, v in rows], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    variances = np.linalg.eigvalsh(np.cov(x.astype(float).T, bias=True))[::-1]
    by_id = {}
    for r in found:
        by_id.setdefault(r.vec_id, {})[r.component] = r
    assert set(by_id) == {i for i, _ in rows}
    count = min(COMPONENTS, x.shape[1])
    for (i, _), row in zip(rows, x):
        parts = by_id[i]
        assert sorted(parts) == list(range(1, count + 1))
        assert {(r.n, r.deviation) for r in parts.values()} == {(n, int(sum((n * row - sums) ** 2)))}
        assert [parts[k + 1].explained for k in range(count)] == pytest.approx(variances[:count] / variances.sum())
    values = np.array([[by_id[i][k + 1].whitened for k in range(count)] for i, _ in rows])
    assert np.abs(np.cov(values.T, bias=True) - np.eye(count)).max() < 1e-9
    assert {r.identity_error < 1e-9 for r in found} == {True}
    # Undoing the whitening keeps all variance of the first components.
    centred = x.astype(float) - (sums / n).astype(float)
    weights = centred.T @ values / n
    assert (weights * weights).sum(axis=0) == pytest.approx(variances[:count])


def test_all_embeddings_and_odd_rows(spark, sf01):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, sf01, "embeddings").where("embedding is not null").collect()]
    odd = [None, [], [math.nan] * 64, [None] * 64, [math.inf] + [0.0] * 63, [1e30] * 64]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows] + [(-1 - k, v, "x") for k, v in enumerate(odd)], "vec_id long, embedding array<float>, n string")
    check(rows, whitened_vectors(table.repartition(3)).collect())
    assert whitened_vectors(table.limit(0)).count() == 0


def test_lengths_and_missing_variance(spark):
    draw = np.random.default_rng(5)
    three = [(i, draw.standard_normal(3).tolist()) for i in range(40)]
    same = [(100 + i, [0.5, -0.5]) for i in range(3)]
    found = whitened_vectors(spark.createDataFrame(three + same, "vec_id long, embedding array<double>")).collect()
    check(three, [r for r in found if r.vec_id < 100])
    assert {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in found if r.vec_id >= 100} == {(3, 0, 0.0, 0.0, 0.0)}


def test_large_entries(spark):
    rows = [(1, [2.0**45, 1.0]), (2, [-(2.0**45), 3.0]), (3, [0.0, 5.0])]
    found = whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.deviation for r in found} == {1: None, 2: None, 3: (3 * 5120 - 9216) ** 2}
