"""Loading and conforming the typed ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorkit.functions.vectors import finite

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``, spread over the cluster."""
    return balanced(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def balanced(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one unsplittable file (a single row group) is read by
    one task, which would then do all the per-row work (event expansion,
    joins, partial aggregation) alone.  A round-robin repartition to the
    default parallelism spreads it; the optimizer still prunes columns and
    pushes filters through the repartition into the Parquet scan.  Large
    multi-file tables already scan in many partitions and are returned
    untouched.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def conform_ratings(
    ratings: DataFrame,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
    time_col: str = "ts",
    id_type: str = "bigint",
) -> DataFrame:
    """Bind a table to the ratings schema and keep the rows training can use.

    A row is usable when its rating is non-null and finite and its time is
    non-null.  There is no range check (off-scale stars stay) and no key:
    repeats and re-rates are all kept.  The filter sits directly on the scan,
    so Parquet receives it as pushed filters.
    """
    missing = [c for c in (user_col, item_col, rating_col, time_col) if c not in ratings.columns]
    if missing:
        raise ValueError(f"ratings table lacks columns {missing}")
    r = F.col(rating_col).cast("double")
    return ratings.where(finite(r) & F.col(time_col).isNotNull()).select(
        F.col(user_col).cast(id_type).alias("user_id"),
        F.col(item_col).cast(id_type).alias("item_id"),
        r.alias("rating"),
        F.col(time_col).cast("bigint").alias("ts"),
    )


# Reference SQL: the usable rows of the ratings table.
USABLE_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating) AND ts IS NOT NULL
"""
