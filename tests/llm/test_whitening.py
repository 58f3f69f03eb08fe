"""Whitening against a dense eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import data_dir
from factorkit.llm import queries, whitening


@pytest.mark.parametrize("dimension, rank", [(1, 1), (5, 5), (40, 40), (40, 3), (120, 120)])
def test_directions_equal_a_dense_solver(dimension, rank):
    rng = np.random.default_rng(dimension + rank)
    X = rng.standard_normal((500, rank)) @ rng.standard_normal((rank, dimension)) + 1000
    V = np.cov(X.T, bias=True).reshape(dimension, dimension)
    wanted = min(8, rank)
    values, directions = whitening.leading(lambda Q: V @ Q, dimension, wanted)
    true_values, true_directions = (x[..., ::-1][..., :wanted] for x in np.linalg.eigh(V))
    assert np.allclose(values, true_values, rtol=1e-10)
    assert np.allclose(np.abs((directions * true_directions).sum(axis=0)), 1, atol=1e-10)


def test_one_dominant_direction_leaves_the_others_exact():
    V = np.diag([1e9, *np.linspace(2, 1, 60)])
    values, directions = whitening.leading(lambda Q: V @ Q, 61, 8)
    assert np.allclose(np.abs(np.diag(directions)), 1, atol=1e-6) and np.allclose(values, np.diag(V)[:8], rtol=1e-6)


def test_query_equals_a_plain_computation(spark):
    tables = data_dir("sf0.001")
    held = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    held = {k: v for k, v in held.items() if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    x = {k: [math.floor(1024 * c) + 100_000 for c in v] for k, v in held.items()}
    n, sums = len(x), [sum(c) for c in zip(*x.values(), strict=True)]
    V = np.cov(np.array(list(x.values()), float).T, bias=True)
    values, directions = (a[..., ::-1][..., :8] for a in np.linalg.eigh(V))
    rows = queries.whiten_embeddings(spark, tables).collect()
    assert len(rows) == 8 * n
    signs = {}
    for r in rows:
        own, c = x[r.vec_id], r.component - 1
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(own, sums, strict=True))
        want = np.dot(np.array(own) - np.array(sums) / n, directions[:, c]) / math.sqrt(values[c])
        sign = signs.setdefault(c, math.copysign(1, want * r.whitened)) if abs(want) > 1e-3 else signs.get(c, 1)
        assert abs(want) <= 1e-3 or r.whitened == pytest.approx(sign * want, abs=1e-8)
        assert r.explained == pytest.approx(values[c] / np.trace(V), rel=1e-9) and r.identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    vectors = [[1.0, 2.0], [3.0, 2.0], [3.0, 2.0], None, [], [1.0], [1.0, None], [nan, 1.0], [1.0, inf]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "id int, vector array<double>, whitened string")
    model = whitening.fit(rows)
    assert model.n == 3 and len(model.variances) == 1  # the second dimension does not vary
    done = {r.id: r.whitened for r in whitening.project(rows, model).collect()}
    assert set(done) == {0, 1, 2} and done[1] == done[2] and len(done[0]) == 1
    assert abs(done[0][0]) == pytest.approx(2**0.5)
    for some in (rows.limit(0), rows.where("id = 0"), rows.where("id = 4")):
        assert all(r.whitened == [] for r in whitening.project(some, whitening.fit(some)).collect())
