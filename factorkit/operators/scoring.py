"""Scoring pairs against factor tables, cold-start handling and error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.functions.vectors import predict_or_zero
from factorkit.operators.split import TRAIN_CTE_SQL
from factorkit.session import stored


def lookup_factors(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Two left equi-joins: ``user_factors`` and ``item_factors`` beside every pair.

    An id with no row (or a null id) gets a null vector; every pair is kept,
    repeats included.  Factor tables have one row per id, so the joins never
    multiply rows.
    """
    u = users.select(F.col("user_id").alias("_u"), F.col("factors").alias("user_factors"))
    i = items.select(F.col("item_id").alias("_i"), F.col("factors").alias("item_factors"))
    out = pairs.join(u, pairs["user_id"] == u["_u"], "left").drop("_u")
    return out.join(i, out["item_id"] == i["_i"], "left").drop("_i")


def predict(pairs: DataFrame, users: DataFrame, items: DataFrame, rank: int | None = None) -> DataFrame:
    """Every column of ``pairs`` plus ``prediction``: dot product, or 0.0 if a vector is missing."""
    looked = lookup_factors(pairs, users, items)
    return looked.select(
        *[F.col(c) for c in pairs.columns],
        predict_or_zero("user_factors", "item_factors", rank).alias("prediction"),
    )


def drop_cold_start(scored: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Drop rows predicted exactly 0.0 (unseen ids score 0.0; NaN stays, as NaN != 0)."""
    return scored.where(F.col(prediction_col) != F.lit(0.0))


def rmse_where(
    scored: DataFrame,
    keep,
    total_name: str = "test_rows",
    label_col: str = "rating",
    prediction_col: str = "prediction",
) -> DataFrame:
    """One row in one aggregation: rmse and count over rows where ``keep``, and all rows.

    rmse is the square root of the mean squared error over the kept rows
    (null when none are kept); ``total_name`` counts every row of ``scored``.
    """
    err = F.col(label_col).cast("double") - F.col(prediction_col).cast("double")
    return scored.agg(
        F.sqrt(F.avg(F.when(keep, err * err))).alias("rmse"),
        F.count(F.when(keep, F.lit(1))).alias("scored_rows"),
        F.count(F.lit(1)).alias(total_name),
    )


def holdout_rmse(scored_test: DataFrame, total_name: str = "test_rows") -> DataFrame:
    """rmse, scored_rows and test_rows of a scored test set under the cold-start rule.

    Rows predicted exactly 0.0 (cold pairs) are left out; NaN predictions stay.
    """
    return rmse_where(scored_test, F.col("prediction") != F.lit(0.0), total_name)


def training_mean_rmse(labelled: DataFrame) -> DataFrame:
    """Baseline: RMSE of predicting every test rating by the mean training rating.

    ``labelled`` carries a ``split`` column.  One aggregation collects the
    training mean and the test sums; the RMSE follows from
    mean((r - m)^2) = mean(r^2) - 2 m mean(r) + m^2.
    """
    is_train = F.col("split") == "train"
    r = F.col("rating")
    agg = labelled.agg(
        F.avg(F.when(is_train, r)).alias("train_mean"),
        F.avg(F.when(~is_train, r)).alias("_m1"),
        F.avg(F.when(~is_train, r * r)).alias("_m2"),
        F.count(F.when(~is_train, F.lit(1))).alias("test_rows"),
    )
    m = F.col("train_mean")
    mse = F.col("_m2") - F.lit(2.0) * m * F.col("_m1") + m * m
    return agg.select(
        "train_mean",
        F.when(F.col("test_rows") > 0, F.sqrt(F.greatest(mse, F.lit(0.0)))).alias("rmse"),
        "test_rows",
    )


def cold_start_breakdown(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test rows by whether their user and item occur in training.

    The seen flags come from left joins against the distinct training ids,
    which are stored first so that skewed partitions of the joins can be split.
    """
    users = stored(train.select(F.col("user_id").alias("_u")).distinct(), "seen-users").withColumn("_us", F.lit(True))
    items = stored(train.select(F.col("item_id").alias("_i")).distinct(), "seen-items").withColumn("_is", F.lit(True))
    t = test.select("user_id", "item_id")
    t = t.join(users, t["user_id"] == users["_u"], "left").join(items, t["item_id"] == items["_i"], "left")
    return t.groupBy(
        F.coalesce(F.col("_us"), F.lit(False)).alias("user_seen"),
        F.coalesce(F.col("_is"), F.lit(False)).alias("item_seen"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))


_VALID = "factors IS NOT NULL AND len(factors) = 15 AND len(list_filter(factors, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0"

# Reference SQL: stored vectors beside every request, exactly as stored.
LOOKUP_FACTORS_SQL = """
SELECT r.request_id, r.user_id, r.item_id, u.factors AS user_factors, i.factors AS item_factors
FROM score_requests r
LEFT JOIN user_vectors u ON r.user_id = u.user_id
LEFT JOIN item_vectors i ON r.item_id = i.item_id
"""

# Reference SQL: every request scored with the valid stored vectors, 0.0 when one is missing.
PREDICT_RATINGS_SQL = f"""
SELECT r.request_id, r.user_id, r.item_id, r.requested_at,
       CASE WHEN u.factors IS NULL OR i.factors IS NULL THEN 0.0
            ELSE list_sum(list_transform(range(15), lambda j: u.factors[j + 1] * i.factors[j + 1])) END AS prediction
FROM score_requests r
LEFT JOIN (SELECT user_id, factors FROM user_vectors WHERE {_VALID}) u ON r.user_id = u.user_id
LEFT JOIN (SELECT item_id, factors FROM item_vectors WHERE {_VALID}) i ON r.item_id = i.item_id
"""

# Reference SQL: the scored requests left after dropping exact 0.0 predictions.
DROP_COLD_START_SQL = f"SELECT * FROM ({PREDICT_RATINGS_SQL}) WHERE prediction <> 0.0"

# Reference SQL: RMSE of the valid stored vectors against all usable ratings.
RMSE_SQL = f"""
WITH usable AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating) AND ts IS NOT NULL
), scored AS (
  SELECT r.rating,
         CASE WHEN u.factors IS NULL OR i.factors IS NULL THEN 0.0
              ELSE list_sum(list_transform(range(15), lambda j: u.factors[j + 1] * i.factors[j + 1])) END AS prediction
  FROM usable r
  LEFT JOIN (SELECT user_id, factors FROM user_vectors WHERE {_VALID}) u ON r.user_id = u.user_id
  LEFT JOIN (SELECT item_id, factors FROM item_vectors WHERE {_VALID}) i ON r.item_id = i.item_id
)
SELECT sqrt(avg(CASE WHEN prediction <> 0.0 THEN (rating - prediction) ^ 2 END)) AS rmse,
       count(CASE WHEN prediction <> 0.0 THEN 1 END) AS scored_rows,
       count(*) AS total_rows
FROM scored
"""

# Reference SQL (after the train/test CTE): the training-mean baseline.
TRAINING_MEAN_RMSE_SQL = "WITH " + TRAIN_CTE_SQL + """
SELECT m.train_mean, sqrt(avg((t.rating - m.train_mean) ^ 2)) AS rmse, count(t.rating) AS test_rows
FROM (SELECT avg(rating) AS train_mean FROM train) m LEFT JOIN test t ON true
GROUP BY m.train_mean
"""

# Reference SQL (after the train/test CTE): test rows by whether user and item were trained.
COLD_START_BREAKDOWN_SQL = "WITH " + TRAIN_CTE_SQL + """
SELECT user_id IN (SELECT user_id FROM train) AS user_seen,
       item_id IN (SELECT item_id FROM train) AS item_seen,
       count(*) AS n_rows
FROM test GROUP BY 1, 2
"""
