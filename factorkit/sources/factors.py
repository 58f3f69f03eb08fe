"""Stored factor vectors: validation and selection of usable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.functions.vectors import valid_vector, vector_reason


def stored_vectors(df: DataFrame, id_col: str) -> DataFrame:
    """``(id_col, factors)`` with ids as bigint."""
    return df.select(F.col(id_col).cast("bigint").alias(id_col), F.col("factors"))


def valid_factors(df: DataFrame, id_col: str, rank: int = 15) -> DataFrame:
    """Rows whose factors are non-null with exactly ``rank`` finite components."""
    return stored_vectors(df, id_col).where(valid_vector(F.col("factors"), rank))


def factor_rejects(df: DataFrame, id_col: str, side: str, rank: int = 15) -> DataFrame:
    """``(side, id, reason)`` for every stored row that cannot be used."""
    reason = vector_reason(F.col("factors"), rank)
    return df.select(F.lit(side).alias("side"), F.col(id_col).cast("bigint").alias("id"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def validate_factor_vectors(users: DataFrame, items: DataFrame, rank: int = 15) -> DataFrame:
    """Unusable rows of both stored tables, with the first reason: null, length, non_finite."""
    return factor_rejects(users, "user_id", "user", rank).unionByName(factor_rejects(items, "item_id", "item", rank))


# Reference SQL: stored vectors that cannot be used, with the first failing reason.
VALIDATE_FACTOR_VECTORS_SQL = """
WITH v AS (
  SELECT 'user' AS side, user_id AS id, factors FROM user_vectors
  UNION ALL
  SELECT 'item' AS side, item_id AS id, factors FROM item_vectors
)
SELECT side, id,
       CASE WHEN factors IS NULL THEN 'null'
            WHEN len(factors) <> 15 THEN 'length'
            ELSE 'non_finite' END AS reason
FROM v
WHERE factors IS NULL OR len(factors) <> 15
   OR len(list_filter(factors, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0
"""
