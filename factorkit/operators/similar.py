"""Lists of similar items from their factor vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.functions.vectors import dot
from factorkit.operators.topk import top_k_by_dot

DECIMALS = 9


def directions(items: DataFrame) -> DataFrame:
    """``(item_id, factors)`` with vectors of length 1; those of zeros are left out.

    Vectors are first divided by their largest component, so that squares stay
    within range however long or short a vector is.
    """
    largest = F.array_max(F.transform("factors", F.abs))
    scaled = items.withColumn("_most", largest).where("_most > 0").select("item_id", F.transform("factors", lambda x: x / F.col("_most")).alias("v"))
    scaled = scaled.withColumn("_length", F.sqrt(dot("v", "v")))
    return scaled.select("item_id", F.transform("v", lambda x: x / F.col("_length")).alias("factors"))


def similar_items(items: DataFrame, k: int, rank: int) -> DataFrame:
    """For each item the ``k`` others with the highest cosine similarity, as ``similar``.

    ``items`` are valid vectors (item_id, factors).  Similarities are rounded to
    nine decimals before they are ranked; ties go to the smaller id.
    """
    unit = directions(items)
    itself = unit.select("item_id", F.col("item_id").alias("other"))
    lists = top_k_by_dot(unit, unit, k, rank, "item_id", "item_id", cand_name="other", seen=itself.toDF("item_id", "other"), decimals=DECIMALS)
    entry = F.transform("recommendations", lambda x: F.struct(x["other"].alias("item_id"), x["rating"].alias("similarity")))
    return lists.select("item_id", entry.alias("similar"))


# Reference SQL (all pairs, for small test tables): the ten most similar other items.
SIMILAR_ITEMS_SQL = """
WITH v AS (
  SELECT item_id, factors FROM item_vectors
  WHERE factors IS NOT NULL AND len(factors) = 15
    AND len(list_filter(factors, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
    AND len(list_filter(factors, lambda x: x <> 0)) > 0
), s AS (
  SELECT a.item_id, b.item_id AS other, round(list_cosine_similarity(a.factors, b.factors), 9) AS similarity
  FROM v a JOIN v b ON a.item_id <> b.item_id
), r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other) AS n FROM s)
SELECT item_id, list({'item_id': other, 'similarity': similarity} ORDER BY n) AS similar FROM r WHERE n <= 10 GROUP BY item_id
"""
