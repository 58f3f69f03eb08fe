"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorkit.session import fresh_dir

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents; columns beyond the usual ones are left out."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(DOCUMENT_COLUMNS)


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    Later jobs read it as often as they need to, and a lost executor costs
    them nothing.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unit_hash(*cols: Column, seed: int = 0) -> Column:
    """A seeded 62-bit hash of the columns, used as a repeatable random order."""
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 62) - 1))


def gapless_slots(df: DataFrame, group: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large the group.

    Rows are spread over as many buckets per group as the session has shuffle
    partitions; a bucket's first number is the count of the buckets before it,
    so no task sees a whole group.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(77), *order), F.lit(parts)).cast("int"))
    counts = df.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most (groups x shuffle partitions) rows, so it is safe to broadcast.
    firsts = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(inside))
        .join(F.broadcast(firsts), [group, "_bucket"])
        .withColumn(slot, (F.col("_first") + F.col("_rank") - 1).cast("long"))
        .drop("_first", "_rank", "_bucket")
    )


def hash_cuts(rows: DataFrame, cuts: dict[str, list[int]], digit_bits: int = 10) -> dict[str, list[tuple[int, int]]]:
    """Where each group's running size in a hash order reaches given totals.

    ``rows`` has ``group_key``, ``order_hash`` (62 bits) and ``size``.  For each
    wanted total the result holds ``(threshold, reached)``: the rows with
    ``order_hash < threshold`` are the longest run from the start whose sizes,
    ``reached``, do not exceed the total.  The search descends the hash digit by
    digit: a level sums sizes per digit below the prefixes still open, at most
    ``2**digit_bits`` sums for each cut, and no row is sorted or moved.  Rows
    with equal hashes fall on the same side.
    """
    found = {key: [(0, 0)] * len(totals) for key, totals in cuts.items()}
    # (group, number of the cut) -> (prefix, size before the prefix)
    open_cuts = {(key, i): (0, 0) for key, totals in cuts.items() for i in range(len(totals))}
    shift = 62
    while open_cuts:
        width = min(digit_bits, shift)
        level = sorted({(key, prefix) for (key, _), (prefix, _) in open_cuts.items()})
        wanted = rows.sparkSession.createDataFrame(level, "group_key string, prefix long")
        sums = (
            rows.withColumn("prefix", F.shiftright("order_hash", shift))
            .join(F.broadcast(wanted), ["group_key", "prefix"])
            .groupBy("group_key", "prefix", F.shiftright("order_hash", shift - width).alias("next"))
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
            .collect()
        )
        below: dict[tuple[str, int], list[tuple[int, int, int]]] = {}
        for r in sums:
            below.setdefault((r.group_key, r.prefix), []).append((r.next, r.size, r.n))
        shift -= width
        still = {}
        for (key, i), (prefix, reached) in open_cuts.items():
            threshold = prefix << (shift + width)
            for digit, size, n in sorted(below.get((key, prefix), [])):
                if reached + size > cuts[key][i]:
                    threshold = digit << shift
                    if n > 1 and shift:
                        still[key, i] = digit, reached
                    break
                reached += size
                threshold = (digit + 1) << shift
            found[key][i] = threshold, reached
        open_cuts = still
    return found
