"""The pyspark.ml layer: column binding, pipeline use and cold-start strategies."""

from __future__ import annotations

from pyspark.ml import Pipeline

from factorkit.operators.estimator import SGDFactorization
from factorkit.operators.sgd import SGDParams, fold


def test_estimator_matches_fold_and_binds_columns(spark):
    rows = [(u, i, float((u + i) % 5 + 1), (u * i) % 9) for u in range(9) for i in range(7) if (u + 2 * i) % 3]
    named = spark.createDataFrame(rows, "who long, what long, stars double, at long")
    est = SGDFactorization(rank=3, maxIter=2, userCol="who", itemCol="what", ratingCol="stars", timeCol="at")
    model = Pipeline(stages=[est]).fit(named).stages[0]
    plain = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    want = {(r.side, r.id): r.factors for r in fold(plain, SGDParams(rank=3, max_iter=2)).collect()}
    got = {("user", r.id): r.factors for r in model.userFactors.collect()}
    got.update({("item", r.id): r.factors for r in model.itemFactors.collect()})
    assert got == want

    pairs = spark.createDataFrame([(1, 2, 9), (100, 2, 9), (1, 100, 9)], "who long, what long, extra int")
    scored = {(r.who, r.what): r.prediction for r in model.transform(pairs).collect()}
    assert scored[(100, 2)] == 0.0 and scored[(1, 100)] == 0.0 and scored[(1, 2)] != 0.0
    dropped = model.copy({model.coldStartStrategy: "drop"}).transform(pairs).collect()
    assert [(r.who, r.what, r.extra) for r in dropped] == [(1, 2, 9)]


def _factors(model):
    return {r.id: r.factors for r in model.userFactors.collect()}


def test_seed_decides_the_start_and_time_is_optional(spark):
    rows = [(u, i, float((u + i) % 5 + 1)) for u in range(6) for i in range(5)]
    untimed = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    fit = lambda seed: _factors(SGDFactorization(rank=3, maxIter=1, seed=seed).fit(untimed))
    assert fit(42) == fit(42)
    assert fit(42) != fit(7)
    timed = spark.createDataFrame([(*r, 5) for r in rows], "user_id long, item_id long, rating double, ts long")
    assert _factors(SGDFactorization(rank=3, maxIter=1, seed=42).fit(timed)) == fit(42)
