"""Align two tokenizers over a corpus: which tokens of one cover the text of which tokens of the other.

Both tokenizations of a text end at byte offsets.  The shorter list of ends is
looked up in the longer one by galloping search; shared ends cut the text into
groups, and the differences between ranks say which tokens overlap.  Pairs of
ids are then counted over all documents, and each document is weighed by the
counts of its links (:mod:`factorkit.llm.alignment_kernel`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.llm import alignment_kernel, packing_kernel
from factorkit.llm.common import saved
from factorkit.operators._shipping import ship_by_value

ship_by_value(alignment_kernel)
ship_by_value(packing_kernel)

FOUND = {
    "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
    "groups": "string", "pairs": "array<long>", "times": "array<int>",
}
OTHERS = "array<struct<pair: long, times: int>>"
#: At most so many of the most frequent pairs are sent to every task, 16 bytes each.
COMMON_PAIRS = 500_000


def align(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """Replace ``text`` by its alignment.

    ``ranks_path`` names a byte-level BPE rank file (tokenizer A, which reads a
    space before the text) and ``pieces_path`` a sentencepiece model (B).  Adds
    the tokens of each, the groups between shared ends, as a number and written as
    ``a1,a2|b1;a3|b2,b3``, the number of overlapping pairs of tokens, and the
    distinct pairs with their ``times``.  A pair holds A's id above 32 bits and B's below.

    A text that is null or empty, or that the tokens of A or B don't spell byte by
    byte, has no tokens: zeros, null ``groups`` and no pairs.  Other columns stay,
    except those named like the new ones.
    """
    rows = docs.drop(*FOUND)
    schema = rows.drop("text").withColumns({c: F.lit(None).cast(kind) for c, kind in FOUND.items()}).schema
    return rows.mapInArrow(alignment_kernel.align_batches(ranks_path, pieces_path), schema)


def common_from(counts: DataFrame, most: int) -> int:
    """The least power of two that no more than ``most`` of the counts ``n`` reach."""
    sizes = counts.groupBy(F.length(F.bin("n")).alias("bits")).count().orderBy(F.desc("bits")).collect()  # at most 63
    least = 1 << (sizes[0].bits if sizes else 0)
    for r in sizes:
        most -= r["count"]
        if most < 0:
            break
        least = 1 << (r.bits - 1)
    return least


def weigh(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` and ``count_sum``.

    A pair counts as often as documents hold it.  ``count_sum`` adds up the counts
    of a document's links, and ``n_best`` is the number of links whose count is the
    highest that A's token has with any of B's.  Both are 0 without links.

    The most frequent pairs make up nearly all links.  Their counts go to every
    task; the others, none of which is frequent, meet their counts in a join.
    """
    rows = aligned.drop("n_best", "count_sum", "_row").withColumn("_row", F.monotonically_increasing_id())
    rows = saved(rows, "aligned")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = saved(counts.withColumn("a", F.shiftright("pair", alignment_kernel.ID_BITS)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("most"))  # as many rows as A's vocabulary at most
    counts = counts.join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))

    least = common_from(counts, common_pairs)
    common = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    run = alignment_kernel.weigh_batches(*(common[c].to_numpy() for c in ("pair", "n", "best")))
    zero, sums = F.lit(0).cast("long"), ("n_best", "count_sum")
    schema = rows.drop("pairs", "times").withColumns({c: zero for c in sums} | {"others": F.array().cast(OTHERS)}).schema
    weighed = saved(rows.mapInArrow(run, schema), "weighed")

    others = weighed.select("_row", F.inline("others")).join(counts.where(F.col("n") < least), "pair").groupBy("_row")
    others = others.agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("_best"), F.sum(F.col("n") * F.col("times")).alias("_sum"))
    whole = {c: F.col(c) + F.coalesce(more, zero) for c, more in zip(sums, ("_best", "_sum"), strict=True)}
    return weighed.drop("others").join(others, "_row", "left").withColumns(whole).drop("_row", "_best", "_sum")
