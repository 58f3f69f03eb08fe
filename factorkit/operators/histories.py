"""Every entity's ratings in the order in which training visits them, as one row per rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorkit.operators.sgd import both_sides, fold_partitions
from factorkit.operators.split import TRAIN_CTE_SQL
from factorkit.session import stored


def rating_histories(train: DataFrame) -> DataFrame:
    """``(side, id, pos, ts, other_id, rating)``: ``pos`` counts an entity's ratings from 1.

    The order is (ts, other_id, rating).  A range shuffle spreads a long history
    over many tasks; positions are counted inside each range, and what earlier
    ranges hold of an entity is added.
    """
    n = fold_partitions(train.sparkSession, 2 * train.count())
    ranged = both_sides(train).repartitionByRange(n, "side", "id", "ts", "other", "rating")
    ranged = stored(ranged.withColumn("_part", F.spark_partition_id()), "ranged-ratings")
    before = Window.partitionBy("side", "id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first entity of a range can have begun in an earlier one, so this has at most one row per range.
    begun = (
        ranged.groupBy("side", "id", "_part").agg(F.count(F.lit(1)).alias("_n"))
        .select("side", "id", "_part", F.sum("_n").over(before).alias("_before"))
        .where(F.col("_before").isNotNull())
    )
    inside = Window.partitionBy("side", "id", "_part").orderBy("ts", "other", "rating")
    return (
        ranged.withColumn("_place", F.row_number().over(inside))
        .join(F.broadcast(begun), ["side", "id", "_part"], "left")
        .select(
            F.when(F.col("side") == 0, "user").otherwise("item").alias("side"),
            "id",
            (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("bigint").alias("pos"),
            "ts",
            F.col("other").alias("other_id"),
            "rating",
        )
    )


# Reference SQL: every training rating with its place among its user's and its item's ratings.
RATING_HISTORIES_SQL = "WITH " + TRAIN_CTE_SQL + """
SELECT 'user' AS side, user_id AS id, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id, rating) AS pos,
       ts, item_id AS other_id, rating FROM train
UNION ALL
SELECT 'item', item_id, row_number() OVER (PARTITION BY item_id ORDER BY ts, user_id, rating), ts, user_id, rating FROM train
"""
