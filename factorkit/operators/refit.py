"""Bring a fitted SGD model up to date after some ratings changed.

A vector depends only on its own ratings and on the other side's seeded
starting vectors, never on fitted ones.  So whoever's ratings did not change
keeps the vector, and everybody else is fitted anew from all ratings they have
now.  A change in the middle of a history needs that, since steps have an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.operators.sgd import SGDParams, fold
from factorkit.session import stored

ENTITY = ["side", "id"]


def changed_entities(old: DataFrame, new: DataFrame) -> DataFrame:
    """Users and items whose ratings differ: side, id and change ('new', 'removed' or 'changed').

    Both tables hold a pair of user and item once at most.
    """
    columns = ["user_id", "item_id", "rating", "ts"]
    tagged = old.select(*columns, F.lit(True).alias("old")).unionByName(new.select(*columns, F.lit(False).alias("old")))
    ratings = tagged.groupBy(*columns).agg(F.bool_or("old").alias("was"), F.bool_or(~F.col("old")).alias("stays"))
    ends = F.array(*(F.struct(F.lit(s).alias("side"), F.col(f"{s}_id").alias("id")) for s in ("user", "item")))
    found = ratings.select(F.inline(ends), "was", "stays").groupBy(*ENTITY).agg(
        F.bool_or("was").alias("was"), F.bool_or("stays").alias("stays"), F.bool_or(F.col("was") != F.col("stays")).alias("differs")
    )
    change = F.when(~F.col("was"), "new").when(~F.col("stays"), "removed").otherwise("changed")
    return found.where("differs").select(*ENTITY, change.alias("change"))


def refit(fitted: DataFrame, new: DataFrame, changed: DataFrame, params: SGDParams = SGDParams()) -> tuple[DataFrame, DataFrame]:
    """The vectors of changed entities, and the complete table (side, id, factors) for the ratings ``new``.

    ``fitted`` is the complete table for the ratings before.
    """
    parts = []
    for side in ("user", "item"):
        own = changed.where((F.col("side") == side) & (F.col("change") != "removed")).select(F.col("id").alias(f"{side}_id"))
        parts.append(fold(new.join(own, f"{side}_id", "left_semi"), params, sides=(side,)))
    anew = stored(parts[0].unionByName(parts[1]), "refitted-vectors")
    for part in parts:
        part.unpersist()
    kept = fitted.join(changed.select(*ENTITY), ENTITY, "left_anti").select(*ENTITY, "factors")
    return anew, kept.unionByName(anew.select(*ENTITY, "factors"))
