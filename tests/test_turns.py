"""The alternating fit over packed histories, and where vectors travel during fits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from factorkit.operators import sgd, turns_kernel
from factorkit.operators.fold_kernel import direct_fold
from factorkit.plans import jobs

SCHEMA = "user_id long, item_id long, rating double, ts long"
PARAMS = sgd.SGDParams(rank=3)


def _ratings():
    """Made-up ratings; everybody rated item 0, some of them twice."""
    rows = [(u, i, float((u * 7 + i) % 5 + 1), (u * i) % 4) for u in range(40) for i in range(9) if i == 0 or (u + i) % 3]
    return rows + rows[:50:7]


def _turns(rows, start, rounds):
    """Every round by single steps: users against items, then items against the new users."""
    vectors = dict(start)
    for _ in range(rounds):
        for side, other, own, far in (("user", "item", 0, 1), ("item", "user", 1, 0)):
            new = {}
            for entity in {r[own] for r in rows}:
                seen = sorted((r[3], r[far], r[2]) for r in rows if r[own] == entity)
                V = [vectors[other, key] for _, key, _ in seen]
                new[side, entity] = direct_fold(vectors[side, entity], V, [r for *_, r in seen], PARAMS.reg_param, PARAMS.step_size, 1)
            vectors |= new
    return vectors


def _vectors(fitted):
    return {(r.side, r.id): r.factors for r in fitted.collect()}


@pytest.mark.parametrize("ratings, long", [(4_000_000, 4096), (25, 4096), (25, 3)])
def test_turns_equal_single_steps_however_histories_are_cut(spark, monkeypatch, tmp_path, ratings, long):
    monkeypatch.setattr(sgd, "EVENTS_PER_BLOCK", ratings)
    monkeypatch.setattr(turns_kernel, "LONG", long)
    monkeypatch.setattr(turns_kernel, "SLICE", 64)
    rows = _ratings()
    train = spark.createDataFrame(rows, SCHEMA)
    want = _turns(rows, _vectors(sgd.seeded_start(train, PARAMS.seed, PARAMS.rank)), 2)
    got = _vectors(sgd.fold_alternating(train, PARAMS, str(tmp_path), rounds=2))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(list(want[k]), abs=1e-12) for k in want)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_turns_send_vectors_past_the_driver(spark, monkeypatch, tmp_path):
    plans, finished = [], sgd._finished

    def seen(staged, *rest):
        plans.append(_plan(staged))
        return finished(staged, *rest)

    monkeypatch.setattr(sgd, "_finished", seen)
    sgd.fold_alternating(spark.createDataFrame(_ratings(), SCHEMA), PARAMS, str(tmp_path), rounds=1)
    assert len(plans) == 2 and not any("Broadcast" in p for p in plans)


def test_every_block_of_histories_has_a_partition_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(sgd, "EVENTS_PER_BLOCK", 12)
    packed = sgd.packed_histories(spark.createDataFrame(_ratings(), SCHEMA), "user")
    blocks = packed.histories.select("block", F.spark_partition_id().alias("partition")).distinct().collect()
    assert len(blocks) > 12 and len({b.partition for b in blocks}) == len({b.block for b in blocks}) == len(blocks)


def test_seeded_vectors_are_neither_joined_nor_broadcast(spark):
    train = spark.createDataFrame(_ratings(), SCHEMA)
    plan = _plan(sgd._stream(train, ("user", "item"), sgd.Seeded(42), 3, 4))
    assert "Join" not in plan and "Broadcast" not in plan


def test_holdout_error_of_the_alternating_fit(spark, monkeypatch, tmp_path):
    spark.createDataFrame(_ratings(), SCHEMA).write.parquet(f"{tmp_path}/ratings.parquet")
    monkeypatch.setattr(jobs, "FROZEN", sgd.SGDParams(rank=3, max_iter=1))
    train, test = ([tuple(r) for r in f(spark, str(tmp_path)).select("user_id", "item_id", "rating", "ts").collect()] for f in (jobs._train, jobs._test))
    vectors = _turns(train, _vectors(sgd.seeded_start(spark.createDataFrame(train, SCHEMA), 42, 3)), 2)
    errors = [(r - vectors["user", u] @ vectors["item", i]) ** 2 for u, i, r, _ in test if ("user", u) in vectors and ("item", i) in vectors]
    got = jobs.sgd_alternating_holdout_rmse(spark, str(tmp_path)).first()
    assert (got.scored_rows, got.test_rows) == (len(errors), len(test))
    assert got.rmse == pytest.approx(math.sqrt(sum(errors) / len(errors)))
