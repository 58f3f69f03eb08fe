"""Properties: results do not depend on row order or partitioning, and models do not interfere."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from factorkit.operators.sgd import SGDParams, fold
from factorkit.operators.split import split_ratings, train_test
from factorkit.plans.experiments import labelled

SCHEMA = "user_id long, item_id long, rating double, ts long"

ratings_rows = st.lists(
    st.tuples(
        st.integers(0, 30), st.integers(0, 20),
        st.sampled_from([0.5, 1.0, 2.5, 4.0, 5.0, -1.0, 10.0]), st.integers(0, 10),
    ),
    min_size=1, max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ratings_rows, parts=st.integers(1, 5))
def test_split_is_disjoint_complete_and_stable(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted(split_ratings(df).collect())
    b = sorted(split_ratings(df.repartition(parts).orderBy("ts")).collect())
    assert a == b
    train, test = train_test(df)
    assert train.count() + test.count() == len(rows)
    sides = {}
    for r in a:
        sides.setdefault((r.user_id, r.item_id), set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())


@SETTINGS
@given(rows=ratings_rows, parts=st.integers(1, 4))
def test_fold_ignores_partitioning(spark, rows, parts):
    params = SGDParams(rank=3, max_iter=2)
    df = spark.createDataFrame(rows, SCHEMA)
    a = {(r.side, r.id): r.factors for r in fold(df, params).collect()}
    b = {(r.side, r.id): r.factors for r in fold(df.repartition(parts).orderBy("rating"), params).collect()}
    assert set(a) == set(b)
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)


def test_two_models_do_not_interfere(spark):
    rows = [(u, i, float((u + 2 * i) % 5 + 1), u * i % 7) for u in range(8) for i in range(6)]
    df = spark.createDataFrame(rows, SCHEMA)
    p1, p2 = SGDParams(rank=3, max_iter=1, step_size=0.01), SGDParams(rank=5, max_iter=4, step_size=0.05)
    first = {(r.side, r.id): r.factors for r in fold(df, p1).collect()}
    fold(df, p2).collect()
    again = {(r.side, r.id): r.factors for r in fold(df, p1).collect()}
    assert first == again
    assert all(len(v) == 3 for v in first.values())


def test_scoring_twice_gives_the_same_rows(spark):
    from factorkit.operators.sgd import SGDFactorizer

    rows = [(u, i, float((u * i) % 5 + 1), i) for u in range(10) for i in range(10) if (u + i) % 4]
    lab = labelled(spark.createDataFrame(rows, SCHEMA))
    model = SGDFactorizer(SGDParams(rank=4, max_iter=3)).fit(lab.where("split = 'train'").drop("split"))
    test = lab.where("split = 'test'").drop("split")
    assert sorted(model.transform(test).collect()) == sorted(model.transform(test).collect())
