"""The SGD fold: worked example, order rules, hot entities cut across partitions, alternating mode."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorkit.operators import fold_kernel
from factorkit.operators.sgd import SGDParams, Supplied, fold, fold_alternating, side_table

SCHEMA = "user_id long, item_id long, rating double, ts long"


def vectors(spark, rows, id_col):
    return spark.createDataFrame(rows, f"{id_col} long, factors array<double>")


def as_dict(fitted):
    return {(r.side, r.id): list(r.factors) for r in fitted.collect()}


@pytest.fixture(scope="module")
def worked(spark):
    train = spark.createDataFrame([(1, 10, 5.0, 100), (1, 20, 3.0, 200), (2, 10, 4.0, 300)], SCHEMA)
    users = vectors(spark, [(1, [0.5, 0.5]), (2, [1.0, 0.0])], "user_id")
    items = vectors(spark, [(10, [1.0, 0.0]), (20, [0.5, 1.0])], "item_id")
    return train, Supplied(users, items)


@pytest.mark.parametrize(
    "max_iter,expected",
    [
        (0, {("user", 1): [1.037175, 0.6933], ("user", 2): [1.29, 0.0],
             ("item", 10): [1.48135, 0.22275], ("item", 20): [0.6075, 1.1025]}),
        (1, {("user", 1): [1.48895939875, 0.8397123425], ("user", 2): [1.5481, 0.0],
             ("item", 10): [1.88980126, 0.4236408], ("item", 20): [0.708675, 1.198725]}),
    ],
)
def test_worked_example(worked, max_iter, expected):
    train, init = worked
    got = as_dict(fold(train, SGDParams(rank=2, max_iter=max_iter, step_size=0.1, reg_param=0.1), init))
    assert set(got) == set(expected)
    for key, vec in expected.items():
        assert got[key] == pytest.approx(vec, abs=1e-12)


def test_zero_rate_returns_start(worked):
    train, init = worked
    got = as_dict(fold(train, SGDParams(rank=2, max_iter=3, step_size=0.0, reg_param=0.1), init))
    assert got[("user", 1)] == [0.5, 0.5] and got[("item", 20)] == [0.5, 1.0]


def test_divergence_fails(worked):
    train, init = worked
    with pytest.raises(ArithmeticError):
        fold(train, SGDParams(rank=2, max_iter=300, step_size=50.0, reg_param=0.1), init)


def brute_fit(rows, user_vec, item_vec, params):
    """Sequential SGD straight from the definition, for comparison."""
    out = {}
    for side, own, other, vec_own, vec_other in (("user", 0, 1, user_vec, item_vec), ("item", 1, 0, item_vec, user_vec)):
        hist = {}
        for r in rows:
            hist.setdefault(r[own], []).append((r[3], r[other], r[2]))
        for eid, h in hist.items():
            h.sort()
            V = [vec_other[o] for _, o, _ in h]
            R = [x for _, _, x in h]
            out[(side, eid)] = fold_kernel.direct_fold(vec_own[eid], V, R, params.reg_param, params.step_size, params.passes)
    return out


@pytest.mark.parametrize("pieces", [64, 4, 2])
def test_hot_entity_cut_across_partitions(spark, monkeypatch, pieces):
    # Made-up ratings: one item holds most rows, one user rates it many times,
    # with repeats, equal timestamps and a mix of light users.
    rng = np.random.default_rng(11)
    rows = []
    for u in range(60):
        for _ in range(int(rng.integers(1, 4))):
            rows.append((u, int(rng.integers(0, 9)), float(rng.integers(1, 6)), int(rng.integers(0, 5))))
    for i in range(1500):
        rows.append((int(rng.integers(0, 60)), 999, float(rng.integers(1, 6)), int(rng.integers(0, 50))))
    rows += [(7, 999, 4.0, 3)] * 5
    rank = 3
    uvec = {u: [float(x) for x in rng.random(rank)] for u in range(60)}
    ivec = {i: [float(x) for x in rng.random(rank)] for i in list(range(9)) + [999]}
    params = SGDParams(rank=rank, max_iter=4, step_size=0.02, reg_param=0.1)
    train = spark.createDataFrame(rows, SCHEMA).repartition(5)
    init = Supplied(vectors(spark, list(uvec.items()), "user_id"), vectors(spark, list(ivec.items()), "item_id"))
    from factorkit.operators import sgd as sgd_module

    # With few pieces in a group, the hot item's are joined in several rounds.
    monkeypatch.setattr(sgd_module, "PIECES", pieces)
    met = spark.sparkContext.accumulator(0)
    join = fold_kernel.join_pieces

    def joined(pdf):
        assert len(pdf) <= pieces
        met.add(1)
        return join(pdf)

    monkeypatch.setattr(fold_kernel, "join_pieces", joined)
    saved = sgd_module.EVENTS_PER_PARTITION
    sgd_module.EVENTS_PER_PARTITION = 150  # about 23 range partitions: the hot item spans many
    try:
        assert sgd_module.fold_partitions(spark, 2 * len(rows)) > 20
        got = as_dict(fold(train, params, init))
    finally:
        sgd_module.EVENTS_PER_PARTITION = saved
    want = brute_fit(rows, uvec, ivec, params)
    assert set(got) == set(want)
    for key in want:
        assert got[key] == pytest.approx(list(want[key]), abs=1e-10)
    assert (met.value > 0) == (pieces < 64)


def test_result_does_not_depend_on_row_order(spark, worked):
    train, init = worked
    params = SGDParams(rank=2, max_iter=2, step_size=0.1, reg_param=0.1)
    a = as_dict(fold(train, params, init))
    b = as_dict(fold(train.orderBy(F.desc("ts")).repartition(3), params, init))
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-13)


def test_alternating_resumes_after_stop(spark, tmp_path):
    rows = [(u, i, float((u * 7 + i) % 5 + 1), (u + i) % 4) for u in range(12) for i in range(8) if (u + i) % 3]
    train = spark.createDataFrame(rows, SCHEMA)
    params = SGDParams(rank=3, max_iter=4)
    full = as_dict(fold_alternating(train, params, str(tmp_path / "a"), rounds=4))
    fold_alternating(train, params, str(tmp_path / "b"), rounds=2)
    resumed = as_dict(fold_alternating(train, params, str(tmp_path / "b"), rounds=4))
    for k in full:
        assert resumed[k] == pytest.approx(full[k], abs=1e-12)
    # the alternating mode reads the other side's latest vectors
    frozen = as_dict(fold(train, SGDParams(rank=3, max_iter=0)))
    one = as_dict(fold_alternating(train, params, str(tmp_path / "c"), rounds=1))
    assert all(one[("user", u)] == pytest.approx(frozen[("user", u)], abs=1e-12) for u in range(12))
    assert any(one[k] != pytest.approx(frozen[k], abs=1e-9) for k in one if k[0] == "item")


def test_planted_structure_frozen_and_alternating(spark, tmp_path):
    """On ratings with real rank-2 structure the alternating scheme recovers it; the frozen one cannot."""
    from conftest import data_dir
    from factorkit.functions.hashing import u01
    from factorkit.operators.scoring import holdout_rmse
    from factorkit.operators.sgd import SGDModel
    from factorkit.plans import experiments as ex
    from factorkit.plans import jobs

    d = data_dir("sf0.001")
    keys = jobs.order_lines_as_ratings(spark, d).where("rating IS NOT NULL AND ts IS NOT NULL")
    planted = keys.select(
        "user_id", "item_id", "ts",
        (F.lit(1.0) + F.lit(2.0) * sum(u01(7, "'user'", "user_id", j) * u01(7, "'item'", "item_id", j) for j in range(2))).alias("rating"),
    )
    lab = ex.labelled(planted)
    train, test = ex.train_of(lab), ex.test_of(lab)
    params = SGDParams()
    frozen = holdout_rmse(SGDModel(fold(train, params), params).transform(test)).first()
    alternating = holdout_rmse(SGDModel(fold_alternating(train, params, str(tmp_path / "alt")), params).transform(test)).first()
    assert frozen.rmse == pytest.approx(1.078560, abs=5e-7)
    assert alternating.rmse == pytest.approx(0.240407, abs=5e-7)
