"""Replace personal data by keyed surrogates of the same kind, form, gender and script.

The same value gets the same surrogate everywhere, so references within and
between documents survive, and distinct values keep distinct surrogates, because
each kind is permuted under the key instead of being drawn at random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.llm import names_kernel, surrogates_kernel
from factorkit.operators._shipping import ship_by_value

ship_by_value(names_kernel)
ship_by_value(surrogates_kernel)

ENTITIES = "array<struct<kind: string, start: int, digest: string, surrogate: string>>"


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Rewrite ``text`` and add ``entities``, one entry for each replacement.

    E-mail and IP addresses, phone, card and social security numbers, access
    keys and names are replaced.  A name is found by a common given name, a title,
    or its place in a greeting, signature or introduction.  An entry has the kind, the place in the new
    text, a keyed digest of the old value, and the surrogate.  Null and empty
    texts stay as they are, with no entities; other columns are kept, but for
    one named ``entities``, which is replaced.
    """
    docs = docs.drop("entities")
    schema = docs.withColumn("entities", F.lit(None).cast(ENTITIES)).schema
    return docs.mapInArrow(surrogates_kernel.rewrite_batches(key), schema)


def collisions(rewritten: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one value; there should be none."""
    # Numbers count by their digits alone; the dots of an address tell it from others.
    digits = F.regexp_replace("e.surrogate", r"(?<=\d)[ \u00a0\u202f()./-]+(?=\d)", "")
    surrogate = F.when(F.col("e.kind").isin("phone", "card", "social"), digits).otherwise(F.col("e.surrogate"))
    return (
        rewritten.select(F.explode("entities").alias("e"))
        .groupBy("e.kind", surrogate.alias("surrogate"))
        .agg(F.min("e.digest").alias("one"), F.max("e.digest").alias("other"))
        .where(F.col("one") != F.col("other"))
    )
