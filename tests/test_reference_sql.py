"""Each job equals its DuckDB reference SQL on the smallest tables and on the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import data_dir
from factorkit.operators import factors, scoring, sgd, split
from factorkit.plans import jobs
from factorkit.sources import factors as stored
from factorkit.sources import orders, ratings

CASES = {
    "conform_ratings": (jobs.conform_ratings, ratings.USABLE_RATINGS_SQL),
    "split_ratings": (jobs.split_ratings, split.SPLIT_RATINGS_SQL),
    "distinct_users": (jobs.distinct_users, factors.DISTINCT_USERS_SQL),
    "distinct_items": (jobs.distinct_items, factors.DISTINCT_ITEMS_SQL),
    "init_user_factors": (jobs.init_user_factors, factors.INIT_USER_FACTORS_SQL),
    "init_item_factors": (jobs.init_item_factors, factors.INIT_ITEM_FACTORS_SQL),
    "attach_factors": (jobs.attach_factors, factors.ATTACH_FACTORS_SQL),
    "order_ratings": (jobs.order_ratings, factors.ORDER_RATINGS_SQL),
    "user_histories": (jobs.user_histories, factors.USER_HISTORIES_SQL),
    "item_histories": (jobs.item_histories, factors.ITEM_HISTORIES_SQL),
    "update_user_factors": (jobs.update_user_factors, sgd.UPDATE_USER_FACTORS_SQL),
    "update_item_factors": (jobs.update_item_factors, sgd.UPDATE_ITEM_FACTORS_SQL),
    "sgd_fit": (jobs.sgd_fit, sgd.SGD_FIT_SQL),
    "sgd_holdout_rmse": (jobs.sgd_holdout_rmse, sgd.SGD_HOLDOUT_RMSE_SQL),
    "sgd_holdout_predictions": (jobs.sgd_holdout_predictions, sgd.SGD_HOLDOUT_PREDICTIONS_SQL),
    "validate_factor_vectors": (jobs.validate_factor_vectors, stored.VALIDATE_FACTOR_VECTORS_SQL),
    "order_lines_as_ratings": (jobs.order_lines_as_ratings, orders.ORDER_LINES_AS_RATINGS_SQL),
    "lookup_factors": (jobs.lookup_factors, scoring.LOOKUP_FACTORS_SQL),
    "predict_ratings": (jobs.predict_ratings, scoring.PREDICT_RATINGS_SQL),
    "drop_cold_start": (jobs.drop_cold_start, scoring.DROP_COLD_START_SQL),
    "rmse": (jobs.rmse, scoring.RMSE_SQL),
    "training_mean_rmse": (jobs.training_mean_rmse, scoring.TRAINING_MEAN_RMSE_SQL),
    "cold_start_breakdown": (jobs.cold_start_breakdown, scoring.COLD_START_BREAKDOWN_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    d = data_dir(scale)
    assert_same(job(spark, d), sql, d)
