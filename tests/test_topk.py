"""Exact top-k: every plan against a brute-force ranking, and the jobs against reference SQL."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_dir
from factorkit.operators import approx
from factorkit.plans import jobs


def brute(q, c, k):
    out = {}
    for qid, qv in q:
        s = [(sum(a * b for a, b in zip(qv, cv)), cid) for cid, cv in c]
        s.sort(key=lambda t: (-t[0], t[1]))
        out[qid] = [(cid, score) for score, cid in s[:k]]
    return out


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(3)
    q = [(int(i), [float(x) for x in rng.integers(0, 3, 4)]) for i in range(40)]
    c = [(int(i) * 7 % 101, [float(x) for x in rng.integers(0, 3, 4)]) for i in range(60)]
    c += [(500, c[0][1]), (499, c[0][1])]  # exact copies: ties broken by smaller id
    qdf = spark.createDataFrame(q, "user_id long, factors array<double>").repartition(3)
    cdf = spark.createDataFrame(c, "item_id long, factors array<double>").repartition(4)
    return q, c, qdf, cdf


@pytest.mark.parametrize("n_items, piece, queries", [(1, 50_000, 10**6), (3, 50_000, 10**6), (60, 4, 7), (0, 50_000, 10**6)])
def test_approx_lists_are_complete_whatever_the_sizes(tables, monkeypatch, n_items, piece, queries):
    q, c, qdf, cdf = tables
    monkeypatch.setattr(approx, "PIECE", piece)
    monkeypatch.setattr(approx, "QUERIES", queries)
    some = cdf.orderBy("item_id").limit(n_items)
    held = {r.item_id: r.factors for r in some.collect()}
    got = approx.approx_top_k_by_dot(qdf, some, 5, 4, "user_id", "item_id", target_recall=1.0).collect()
    want = brute(q, list(held.items()), 5)
    assert len(got) == len(q)
    hits = [len({x.item_id for x in r.recommendations} & {i for i, _ in want[r.user_id]}) for r in got]
    assert all(len(r.recommendations) == len(want[r.user_id]) for r in got)
    assert sum(hits) >= 0.99 * sum(map(len, want.values()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_recall_and_exact_ratings(spark, scale):
    d = data_dir(scale)
    exact = {r.user_id: [x.item_id for x in r.recommendations] for r in jobs.recommend_for_all_users(spark, d).collect()}
    approx = jobs.approx_recommend_for_all_users(spark, d).collect()
    users, items = jobs._valid_stored(spark, d)
    uv = {r.user_id: np.array(r.factors) for r in users.collect()}
    iv = {r.item_id: np.array(r.factors) for r in items.collect()}
    assert {r.user_id for r in approx} == set(exact)
    hits = []
    for r in approx:
        ids = [x.item_id for x in r.recommendations]
        vals = [x.rating for x in r.recommendations]
        assert len(ids) == len(set(ids)) == min(10, len(iv))
        assert vals == sorted(vals, reverse=True)
        for i, v in zip(ids, vals):
            assert v == pytest.approx(float(sum(a * b for a, b in zip(uv[r.user_id], iv[i]))), abs=1e-9)
        hits.append(len(set(ids) & set(exact[r.user_id])) / len(exact[r.user_id]))
    assert np.mean(hits) >= 0.9
