"""Stand-in ratings from order tables: customers as users, parts as items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_lines_as_ratings(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (customer, part) bought: rating = ceil(max quantity / 10), ts = last order time.

    The join is an inner equi-join on the order key followed by one
    aggregation on the pair (map-side partial aggregation collapses repeated
    line items).  ``ts`` counts whole seconds from 1970-01-01 00:00:00 to the
    latest order date read as wall-clock time, so it does not depend on the
    session time zone.
    """
    li = lineitem.select("l_orderkey", "l_partkey", "l_quantity").where(F.col("l_partkey").isNotNull())
    od = orders.select("o_orderkey", "o_custkey", "o_orderdate").where(F.col("o_custkey").isNotNull())
    joined = li.join(od, li["l_orderkey"] == od["o_orderkey"])
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    agg = joined.groupBy(
        F.col("o_custkey").cast("int").alias("user_id"), F.col("l_partkey").cast("int").alias("item_id")
    ).agg(F.max("l_quantity").alias("_q"), F.max(F.col("o_orderdate").cast("timestamp_ntz")).alias("_d"))
    return agg.select(
        "user_id",
        "item_id",
        F.ceil(F.col("_q") / F.lit(10.0)).cast("double").alias("rating"),
        F.timestamp_diff("SECOND", epoch, F.col("_d")).cast("bigint").alias("ts"),
    )


# Reference SQL: the stand-in ratings table built from the order tables.
ORDER_LINES_AS_RATINGS_SQL = """
SELECT CAST(o_custkey AS INT) AS user_id,
       CAST(l_partkey AS INT) AS item_id,
       CAST(CEIL(MAX(l_quantity) / 10) AS DOUBLE) AS rating,
       CAST(EPOCH(MAX(o_orderdate)) AS BIGINT) AS ts
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL
GROUP BY 1, 2
"""
