"""Merging a rating change feed into the ratings table: latest change per pair wins.

Candidates for a (user_id, item_id) pair are the usable rows of the ratings
table and every update message; an update with a null rating withdraws the
pair, an update with a NaN or infinite rating is ignored.  The winner is the
candidate with the greatest key

    (ts, is_update, update_id, rating)

so the latest event time wins, an update beats a ratings row at equal time,
then the larger update_id, then the larger rating.  Arrival order never
matters, and taking a maximum is idempotent, so a message delivered twice,
or a batch replayed after a restart, changes nothing.

The merge keeps the winner's whole key and withdrawals as tombstones (the
*state*), because a message arriving later may carry an older event time:
it must lose to the tombstone instead of bringing the pair back.  The
published table is the state without tombstones.  The merge is one
aggregation on the pair with map-side partial aggregation, so a pair that
is re-rated very often collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.functions.vectors import finite

LONG_MIN = -(2**63)
STATE_COLUMNS = ("user_id", "item_id", "ts", "is_update", "update_id", "rating", "withdrawn")


def ratings_candidates(usable: DataFrame) -> DataFrame:
    """Usable ratings rows as merge candidates (never withdrawals)."""
    return usable.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("ts").cast("bigint").alias("ts"),
        F.lit(0).alias("is_update"),
        F.lit(LONG_MIN).cast("bigint").alias("update_id"),
        F.col("rating").cast("double").alias("rating"),
        F.lit(False).alias("withdrawn"),
    )


def update_candidates(updates: DataFrame) -> DataFrame:
    """Update messages as candidates: null rating withdraws, non-finite rating is ignored."""
    r = F.col("rating").cast("double")
    return updates.where(r.isNull() | finite(r)).select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("ts").cast("bigint").alias("ts"),
        F.lit(1).alias("is_update"),
        F.col("update_id").cast("bigint").alias("update_id"),
        r.alias("rating"),
        r.isNull().alias("withdrawn"),
    )


def merge_key():
    """The struct whose maximum picks a pair's winner (payload fields ride along)."""
    return F.struct(
        F.col("ts"), F.col("is_update"), F.col("update_id"),
        F.coalesce(F.col("rating"), F.lit(float("-inf"))).alias("rating_key"),
        F.col("rating"), F.col("withdrawn"),
    )


def unpack(winners: DataFrame) -> DataFrame:
    """``(user_id, item_id, w)`` rows of winning keys back in state layout."""
    return winners.select(
        "user_id", "item_id",
        F.col("w.ts").alias("ts"), F.col("w.is_update").alias("is_update"),
        F.col("w.update_id").alias("update_id"), F.col("w.rating").alias("rating"),
        F.col("w.withdrawn").alias("withdrawn"),
    )


def merge(candidates: DataFrame) -> DataFrame:
    """The winning candidate of every pair (tombstones included), in state layout."""
    return unpack(candidates.groupBy("user_id", "item_id").agg(F.max(merge_key()).alias("w")))


def published(state: DataFrame) -> DataFrame:
    """The ratings table a reader sees: one row per pair that is not withdrawn."""
    return state.where(~F.col("withdrawn")).select("user_id", "item_id", "rating", "ts")


def upsert(usable: DataFrame, updates: DataFrame) -> DataFrame:
    """State after applying ``updates`` to the usable ratings."""
    return merge(ratings_candidates(usable).unionByName(update_candidates(updates)))


def apply_to_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """State after applying more ``updates`` to an earlier state."""
    return merge(state.select(*STATE_COLUMNS).unionByName(update_candidates(updates)))


# Reference SQL: the merged ratings table.
UPSERT_RATING_UPDATES_SQL = """
WITH c AS (
  SELECT user_id, item_id, ts, 0 AS is_update, -9223372036854775808 AS update_id, rating, false AS withdrawn
  FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating) AND ts IS NOT NULL
  UNION ALL
  SELECT user_id, item_id, ts, 1, update_id, rating, rating IS NULL
  FROM rating_updates
  WHERE rating IS NULL OR NOT (isnan(rating) OR isinf(rating))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
           ORDER BY ts DESC, is_update DESC, update_id DESC, coalesce(rating, '-inf'::DOUBLE) DESC) AS rn
  FROM c
)
SELECT user_id, item_id, rating, ts FROM r WHERE rn = 1 AND NOT withdrawn
"""
