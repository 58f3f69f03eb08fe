"""Join served predictions with what users did next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorkit.functions.vectors import finite
from factorkit.operators.scoring import PREDICT_RATINGS_SQL

PAIR = ["user_id", "item_id"]


def next_ratings(requests: DataFrame, usable: DataFrame, updates: DataFrame) -> DataFrame:
    """Add to each request ``rating`` and ``rated_at``: the pair's first rating at or after ``requested_at``.

    Ratings come from the table ``usable`` and from ``updates`` with a finite
    rating.  At one time an update beats a table row, then the larger
    ``update_id`` and the larger rating win.  Requests without a user or an item
    are kept and get nulls.  Requests and ratings of a pair are laid out in one
    descending order, where the last rating seen is the next one in time.
    """
    choice = F.struct("is_update", "update_id", "rating")
    told = usable.select(*PAIR, "ts", F.lit(0).alias("is_update"), F.lit(0).cast("bigint").alias("update_id"), "rating")
    told = told.unionByName(updates.where(finite(F.col("rating"))).select(*PAIR, "ts", F.lit(1).alias("is_update"), "update_id", "rating"))
    # Only pairs that were asked for take part, and each time of a pair has one rating.
    told = told.join(requests.select(*PAIR).distinct(), PAIR, "left_semi").groupBy(*PAIR, "ts").agg(F.max(choice).alias("best"))

    known = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    none = [F.lit(None).cast("double").alias("rating"), F.lit(None).cast("bigint").alias("rated_at")]
    asked = requests.select(F.struct(*requests.columns).alias("request"), *PAIR, F.unix_micros("requested_at").alias("at"), *none)
    given = told.select(F.lit(None).cast(asked.schema["request"].dataType).alias("request"), *PAIR, (F.col("ts") * 1_000_000).alias("at"), F.col("best.rating").alias("rating"), F.col("ts").alias("rated_at"))
    # At equal times the rating comes first, since it answers the request.
    order = Window.partitionBy(*PAIR).orderBy(F.desc("at"), F.col("request").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    following = F.last(F.when(F.col("request").isNull(), F.struct("rating", "rated_at")), ignorenulls=True).over(order)
    met = asked.where(known).unionByName(given).withColumn("next", following).where(F.col("request").isNotNull())
    return met.select("request.*", "next.rating", "next.rated_at").unionByName(requests.where(~known).select("*", *none))


# Reference SQL: every request with its prediction and the first rating that followed.
REQUEST_OUTCOMES_SQL = f"""
WITH told AS (
  SELECT user_id, item_id, ts, 0 AS is_update, 0 AS update_id, rating FROM ratings
  WHERE ts IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating)
  UNION ALL
  SELECT user_id, item_id, ts, 1, update_id, rating FROM rating_updates
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating)
), met AS (
  SELECT p.request_id, t.rating, t.ts, row_number() OVER (PARTITION BY p.request_id
         ORDER BY t.ts, t.is_update DESC, t.update_id DESC, t.rating DESC) AS n
  FROM score_requests p JOIN told t ON p.user_id = t.user_id AND p.item_id = t.item_id AND t.ts * 1000000 >= epoch_us(p.requested_at)
)
SELECT p.request_id, p.user_id, p.item_id, p.prediction, m.rating, m.ts AS rated_at
FROM ({PREDICT_RATINGS_SQL}) p LEFT JOIN met m ON p.request_id = m.request_id AND m.n = 1
"""
