"""Results do not depend on how many files a table has or on what fits a broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from factorkit.operators import sgd
from factorkit.functions import hashing_kernel
from factorkit.functions.hashing import seeded_vector
from factorkit.functions.hashing_kernel import seeded_vectors
from factorkit.operators.factors import attach_seeded_factors
from factorkit.plans import jobs

TABLES = ("ratings", "rating_lines", "rating_updates", "score_requests", "user_vectors", "item_vectors")


@pytest.fixture(scope="module")
def in_many_files(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("stream, batch", [
    (jobs.stream_upsert_rating_updates, jobs.upsert_rating_updates),
    (jobs.stream_ingest_rating_lines, jobs.read_rating_lines),
    (jobs.stream_score_requests, jobs.predict_ratings),
])
def test_streaming_jobs_read_every_file_of_a_table(spark, in_many_files, stream, batch):
    want = batch(spark, data_dir("sf0.001")).count()
    assert stream(spark, data_dir("sf0.001")).count() == want
    assert stream(spark, in_many_files).count() == want


def test_ratings_without_a_supplied_vector_drop_out_at_any_budget(spark, monkeypatch):
    rows = [(u, i, float(u + i), 1) for u in range(4) for i in range(3)]
    train = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    users = spark.createDataFrame([(u, [0.5, 0.25]) for u in range(4)], "user_id long, factors array<double>")
    items = spark.createDataFrame([(i, [0.5, 1.0]) for i in range(2)], "item_id long, factors array<double>")

    def fit(ratings):
        fitted = sgd.fold(ratings, sgd.SGDParams(rank=2, max_iter=1), sgd.Supplied(users, items), sides=("user",))
        return {r.id: [round(x, 12) for x in r.factors] for r in fitted.collect()}

    want = fit(train.where(F.col("item_id") < 2))
    assert fit(train) == want
    monkeypatch.setattr(sgd, "VECTOR_BROADCAST_BYTES", 0)
    assert fit(train) == want


def test_grid_has_a_row_for_every_point_without_test_rows(spark):
    train = spark.createDataFrame([(1, 1, 3.0, 1), (2, 1, 4.0, 2)], "user_id long, item_id long, rating double, ts long")
    rows = sgd.fold_grid(train, train.limit(0), (2, 3), (0, 1)).collect()
    assert {(r["rank"], r.max_iter) for r in rows} == {(2, 0), (2, 1), (3, 0), (3, 1)}
    assert all(r.rmse is None and r.test_rows == 0 for r in rows)


def test_vectors_hashed_together_equal_those_of_the_sql_expression(spark):
    ids = [0, 7, -3, None, 2**63 - 1]
    for side in ("user", "item"):
        rows = spark.createDataFrame([(i,) for i in ids], "id long").select("id", seeded_vector(42, f"'{side}'", "id", 12).alias("v"))
        want = {r.id: r.v for r in rows.collect()}
        assert seeded_vectors(42, side, ids, 12).tolist() == [want[i] for i in ids]


def test_vectors_are_hashed_once_for_the_ratings_of_an_id(spark, monkeypatch):
    hashed = spark.sparkContext.accumulator(0)
    whole = hashing_kernel.seeded_vectors

    def counted(seed, tag, ids, rank):
        hashed.add(len(ids))
        return whole(seed, tag, ids, rank)

    monkeypatch.setattr(hashing_kernel, "seeded_vectors", counted)
    train = spark.range(500).select(F.lit(1).cast("long").alias("user_id"), (F.col("id") % 5).alias("item_id"), F.lit(3.0).alias("rating"), F.col("id").alias("ts"))
    assert len(attach_seeded_factors(train.coalesce(1), 42, 3).collect()) == 500
    assert hashed.value == 6
