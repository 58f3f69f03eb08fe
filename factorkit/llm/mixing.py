"""Mix overlapping sources to target weights.

Documents that belong to the same set of sources are interchangeable for the
mix, so they are first summed into one *membership pattern*.  A minimum-cost
flow then routes each pattern's words to the quotas of its sources.  Repeating
words costs more each time, which makes the flow use fresh words before it
repeats any.  Sources that no document connects have nothing to do with each
other, so each connected group of sources is a flow of its own, and tasks solve
them side by side.  Last, a seeded order decides which documents of a pattern
carry the part that does not come out as whole repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorkit.llm import flow, mixing_kernel
from factorkit.llm.common import saved, unit_hash
from factorkit.llm.near_duplicates import components
from factorkit.operators._shipping import ship_by_value

ship_by_value(flow)
ship_by_value(mixing_kernel)

HASH_BITS = 62
DIGIT_BITS = 10


def quotas(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds ``target`` to ``sizes`` (``source``, ``size``): the words wanted from each source.

    Weights are 1, 2, 3 in turn, over all words there are; sources go by code
    point, null last.  A quota stops at ``max_repeats`` times the source's words;
    what it leaves over is shared again by weight.
    """
    # The numbers of a sorted table's rows hold their partition above bit 33 and their place in it below.
    placed = saved(sizes.orderBy(F.asc_nulls_last("source")).withColumn("at", F.monotonically_increasing_id()), "sources")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    ends = placed.groupBy(part.alias("part")).agg((F.max(place) + 1).alias("n")).orderBy("part").collect()
    firsts = [(r.part, sum(e.n for e in ends[:i])) for i, r in enumerate(ends)]
    firsts = sizes.sparkSession.createDataFrame(firsts, "part long, first long")
    weighed = placed.join(F.broadcast(firsts), part == F.col("part")).withColumn("weight", 1 + (F.col("first") + place) % 3)
    most, unit, n_full = F.col("size") * float(max_repeats), 0.0, -1
    while True:
        full = F.col("weight") * unit > most
        sums = weighed.agg(
            F.count_if(full).alias("n_full"),
            F.sum(F.when(full, -most).otherwise(0.0) + F.col("size")).alias("left"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if sums.n_full == n_full or not sums.weight:
            return weighed.select("source", "size", F.least(F.col("weight") * unit, most).alias("target"))
        unit, n_full = sums.left / sums.weight, sums.n_full


def first_rows(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Where each group's running size in a hash order reaches a given total.

    ``rows`` has ``group_key``, ``order_hash`` and ``size``, ``totals`` has
    ``group_key`` and ``total``.  In the result, the rows with ``order_hash < below``
    are the longest run from the start whose sizes, ``reached``, do not exceed the
    total.  The search descends the hash digit by digit and sums sizes for each
    digit, so that no task sees more than ``2**DIGIT_BITS`` sums of a group.
    Groups without rows are left out.
    """
    still = totals.select("group_key", "total", F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("reached"))
    done, shift = None, HASH_BITS
    while shift:
        low = max(0, shift - DIGIT_BITS)
        sums = (
            rows.withColumn("prefix", F.shiftright("order_hash", shift))
            .join(still, ["group_key", "prefix"])
            .groupBy("group_key", "total", "reached", F.shiftright("order_hash", low).alias("digit"))
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
            .withColumn("upto", F.col("reached") + F.sum("size").over(Window.partitionBy("group_key").orderBy("digit")))
        )
        stop = F.struct("digit", (F.col("upto") - F.col("size")).alias("reached"), "n")
        end = F.struct((F.max("digit") + 1).alias("digit"), F.max("upto").alias("reached"), F.lit(0).cast("long").alias("n"))
        level = sums.groupBy("group_key", "total").agg(F.coalesce(F.min(F.when(F.col("upto") > F.col("total"), stop)), end).alias("cut"))
        level = saved(level.select("group_key", "total", F.col("cut.digit").alias("prefix"), "cut.reached", "cut.n"), "cuts")
        is_open = (F.col("n") > 1) & F.lit(low > 0)
        closed = level.where(~is_open).select("group_key", F.shiftleft("prefix", low).alias("below"), "reached")
        done = closed if done is None else done.union(closed)
        still, shift = level.where(is_open).drop("n"), low
        if still.isEmpty():
            break
    return done


def source_key(source: Column) -> Column:
    """A source as a string that is never null."""
    return F.to_json(F.struct(source.alias("source")))


def words_taken(patterns: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Words to take from each pattern (``group_key``, ``members``, ``size``), as ``taken``."""
    shares = patterns.select("group_key", "size", F.explode("members").alias("source")).withColumn("row", source_key(F.col("source")))
    first = source_key(F.col("members")[0]).alias("root")
    links = patterns.where(F.size("members") > 1).select(first, F.explode("members").alias("source"))
    groups = components(links.select(source_key(F.col("source")).alias("row"), "root"))
    goals = targets.select(source_key(F.col("source")).alias("row"), "target")
    share = F.struct("group_key", "size", "source", "target")
    return (
        shares.join(groups, "row", "left")
        .join(goals, "row", "left")
        .groupBy(F.coalesce("root", "row").alias("group"))
        .agg(F.collect_list(share).alias("shares"))
        .mapInArrow(mixing_kernel.route_batches(max_repeats), "group_key string, size long, taken long")
    )


def mix(
    rows: DataFrame,
    targets: dict[str | None, float] | DataFrame | None = None,
    max_repeats: int = 3,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each document; also the targets it used.

    ``rows`` has ``doc_id``, ``sources`` (array of the sources a document belongs
    to) and ``size`` (long); the result adds ``repeats`` (0 to ``max_repeats``).
    All other columns are kept, but for one named ``repeats``, which is replaced.
    ``targets`` gives the words wanted from each source, as a table its columns are
    ``source`` and ``target``; without it they follow :func:`quotas`.  There may be
    any number of sources.  Documents of size 0 are repeated like others of their
    sources, or taken once if those have no words at all.  A null doc_id is an id
    like any other, and repeated rows share one decision.  An empty or null
    ``sources`` belongs to no quota and is taken 0 times.  An empty table gives
    an empty result.
    """
    members = F.array_sort(F.array_distinct("sources"))
    group_key, order_hash = F.to_json(F.struct(members.alias("members"))), unit_hash(F.col("doc_id"), seed=seed)
    keyed = rows.select(members.alias("members"), group_key.alias("group_key"), order_hash.alias("order_hash"), "size")
    keyed = saved(keyed, "mix-rows")
    patterns = saved(keyed.groupBy("group_key").agg(F.first("members").alias("members"), F.sum("size").alias("size")), "patterns")
    if targets is None:
        shares = patterns.select(F.explode("members").alias("source"), "size")
        targets = saved(quotas(shares.groupBy("source").agg(F.sum("size").alias("size")), max_repeats), "targets")
    elif isinstance(targets, dict):
        targets = rows.sparkSession.createDataFrame(list(targets.items()), "source string, target double")

    has_words = F.col("size") > 0
    taken = saved(
        words_taken(patterns, targets, max_repeats).select(
            "group_key",
            F.when(has_words, F.expr("int(taken div nullif(size, 0))")).otherwise(1).alias("whole"),
            F.when(has_words, F.expr("taken % nullif(size, 0)")).otherwise(0).alias("total"),
        ),
        "taken",
    )
    sized = keyed.drop("members")
    cuts = first_rows(sized, taken.where("total > 0"))
    # What the first cut leaves open for want of a document that fits is filled up with small ones.
    gaps = taken.join(cuts, "group_key").select("group_key", "below", (F.col("total") - F.col("reached")).alias("total"))
    gaps = saved(gaps.withColumn("fits", F.when(F.col("total") >= 4, F.expr("total div 4")).otherwise(-1)), "gaps")
    later = sized.join(gaps.drop("total"), "group_key").where("order_hash >= below and size <= fits")
    fill = first_rows(later, gaps.where("fits > 0")).select("group_key", F.col("below").alias("fill"))
    plan = taken.join(gaps.drop("total"), "group_key", "left").join(fill, "group_key", "left")
    plan = saved(plan.select(F.col("group_key").alias("_group"), F.struct("whole", "below", "fits", "fill").alias("_plan")), "mix-plan")
    again = (order_hash < F.col("_plan.below")) | (F.col("size") <= F.col("_plan.fits")) & (order_hash < F.col("_plan.fill"))
    repeats = F.coalesce(F.col("_plan.whole") + F.coalesce(again, F.lit(False)).cast("int"), F.lit(0))
    kept = rows.drop("repeats")
    return kept.withColumn("_group", group_key).join(plan, "_group", "left").select(*kept.columns, repeats.alias("repeats")), targets
