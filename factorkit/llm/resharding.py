"""Move documents from old shards to new ones, moving as few bytes as possible.

The bytes of the old shards and the capacities of the new ones form a
transport problem on a small graph: keeping a byte in its shard is free,
moving one costs one.  Its minimum-cost flow says how many bytes go from where
to where.  Each such transfer is a *block*, a range of the old shard's seeded
hash order, so a document's new shard follows from its old shard, its id
and its text alone, without sorting or joining documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorkit.llm.common import gapless_slots, hash_cuts, saved, unit_hash
from factorkit.llm.flow import min_cost_flow
from factorkit.session import fresh_dir

SEED = 29


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one, so that empty documents count too."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def transfers(old_sizes: dict[int, int], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes to move from each old to each new shard; a pair of equal ids stays in place.

    The capacities must hold everything.
    """
    if sum(old_sizes.values()) > sum(capacities.values()):
        raise ValueError("the new shards are too small")
    arcs = [("start", ("old", i), size, 0) for i, size in old_sizes.items()]
    arcs += [
        (("old", i), ("new", j), old_sizes[i], int(i != j)) for i in old_sizes for j in capacities
    ]
    arcs += [(("new", j), "end", room, 0) for j, room in capacities.items()]
    flows = min_cost_flow(arcs, "start", "end")
    return {
        (a[1], b[1]): flow
        for (a, b, _, _), flow in zip(arcs, flows, strict=True)
        if flow and a[0] == "old"
    }


def reshard(docs: DataFrame, old_shard: Column, n_shards: int) -> DataFrame:
    """Rewrite documents into ``n_shards`` shards of nearly equal bytes.

    ``docs`` has ``doc_id`` and ``text``; ``old_shard`` gives the shard a document
    lies in now, from 0; the number of old shards must be small, since the driver
    sees one size for each.  The result is read back from the new files and adds
    ``size``, ``shard``, ``slot`` (gapless from 0 in a shard) and ``moved``.
    Shards that neither lose nor gain bytes are not rewritten.  Null texts count
    as empty, repeated rows go to the same shard in slots of their own, and an
    empty table gives an empty result.  Other columns are kept, but for those
    that have the name of an added one.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "shard", "slot", "moved", "order_hash")
    keyed = docs.select(
        "*",
        text_bytes(F.col("text")).alias("size"),
        old_shard.cast("int").alias("_old"),
        # The text tells documents apart that share an id or have none.
        unit_hash(F.col("doc_id"), F.col("text"), seed=SEED).alias("order_hash"),
    )
    sizes = saved(keyed.select(F.col("_old").cast("string").alias("group_key"), "order_hash", "size"), "shard-sizes")
    old = {int(r.group_key): r.size for r in sizes.groupBy("group_key").agg(F.sum("size").alias("size")).collect()}
    total = sum(old.values())
    flows = transfers(old, {j: total // n_shards + (j < total % n_shards) for j in range(n_shards)})

    goals: dict[int, list[int]] = {}
    ends: dict[str, list[int]] = {}
    for (i, j), size in sorted(flows.items()):
        goals.setdefault(i, []).append(j)
        reached = ends.setdefault(str(i), [0])
        reached.append(reached[-1] + size)
    cuts = hash_cuts(sizes, {i: e[1:-1] for i, e in ends.items() if len(e) > 2})
    plan = spark.createDataFrame(
        [(i, [at for at, _ in cuts.get(str(i), [])], goals[i]) for i in goals], "_old int, _cuts array<long>, _goals array<int>"
    )
    placed = keyed.join(F.broadcast(plan), "_old").withColumn(
        "shard", F.expr("_goals[size(filter(_cuts, c -> c <= order_hash))]")
    )
    placed = placed.withColumn("moved", F.col("shard") != F.col("_old"))
    changed = {x for i, j in flows if i != j for x in (i, j)}
    kept = [j for j in range(n_shards) if j not in changed]
    placed = gapless_slots(
        placed.select(*docs.columns, "size", "shard", "moved", "order_hash"), "shard", ["order_hash"]
    ).drop("order_hash")
    folder = fresh_dir(spark, "shards")
    placed.where(~F.col("shard").isin(kept)).write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(placed.schema).parquet(folder).select(placed.columns)
    return written.unionByName(placed.where(F.col("shard").isin(kept))) if kept else written
