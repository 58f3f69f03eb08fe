"""Repeatable train/test split by a hash of the (user, item) pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.functions.hashing import u01, u01_duckdb


def split_column(seed: int = 42, train_fraction: float = 0.8, user_col="user_id", item_col="item_id"):
    """'train' when u01(seed, 'split', user, item) < train_fraction, else 'test'."""
    return F.when(
        u01(seed, "'split'", user_col, item_col) < F.lit(train_fraction), F.lit("train")
    ).otherwise(F.lit("test"))


def split_ratings(ratings: DataFrame, seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """Label each rating 'train' or 'test'.

    The label is a function of the pair alone, so every repeat of a pair lands
    on the same side and the split does not depend on row order or
    partitioning.  It is a narrow projection: no shuffle.
    """
    if not 0.0 <= train_fraction <= 1.0:
        raise ValueError("train_fraction must lie in [0, 1]")
    return ratings.withColumn("split", split_column(seed, train_fraction))


def train_test(ratings: DataFrame, seed: int = 42, train_fraction: float = 0.8):
    """The two sides of :func:`split_ratings` as separate DataFrames."""
    h = u01(seed, "'split'", "user_id", "item_id")
    return ratings.where(h < F.lit(train_fraction)), ratings.where(~(h < F.lit(train_fraction)))


_SPLIT_HASH = u01_duckdb("42", "'split'", "user_id", "item_id")

# Reference SQL: usable ratings labelled by the hash split.
SPLIT_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts,
       CASE WHEN {_SPLIT_HASH} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating) AND ts IS NOT NULL
"""

# Reference SQL: the training rows of the split (used as a CTE by other checks).
TRAIN_CTE_SQL = f"""
usable AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating) AND ts IS NOT NULL
),
train AS (SELECT * FROM usable WHERE {_SPLIT_HASH} < 0.8),
test AS (SELECT * FROM usable WHERE NOT ({_SPLIT_HASH} < 0.8))
"""
