"""Join documents by the Jaccard similarity of their word n-grams, with MinHash labels.

Exact copies are gathered first, and one of each stands for all.  Every text
gets one label in each of several tables, made of a few minimum hashes; texts
that share a label, a *node*, are candidates.  A label is as long as the expected
recall at the wanted similarity allows.  Candidates are then compared by their
exact shingle sets.

A node may hold very many similar texts.  Its texts are dealt into cells of
bounded size, and each two cells are compared by a task of their own, which
returns sums and one connection for each text instead of pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.llm import near_kernel
from factorkit.llm.common import saved
from factorkit.operators._shipping import ship_by_value

ship_by_value(near_kernel)

TREES = 10
CELL = 256
FILTER_BITS = 1 << 26
SIGNED = "row long, doc_id long, copy_key binary, shingles binary, labels array<long>"


def prefix_depth(similarity: float, target_recall: float, trees: int = TREES, deepest: int = 8) -> int:
    """The longest label prefix at which pairs of the given similarity still meet often enough."""
    depth = deepest
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < target_recall:
        depth -= 1
    return depth


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``row``, ``root``), as ``row`` and its smallest member ``root``.

    Each round takes the smallest label among the neighbours and then the label
    of that label, which joins long chains in few rounds.
    """
    both = links.union(links.select("root", "row")).where("row <> root").distinct()
    edges = saved(both.toDF("row", "other"), "links")
    labels = saved(edges.groupBy("row").agg(F.min("other").alias("other")).select("row", F.least("row", "other").alias("root")), "labels")
    while True:
        around = edges.join(labels.toDF("other", "near"), "other").groupBy("row").agg(F.min("near").alias("near"))
        nearer = saved(labels.join(around, "row").select("row", F.least("root", "near").alias("root")), "labels")
        jumped = nearer.join(nearer.toDF("root", "further"), "root").select("row", F.least("root", "further").alias("root"))
        jumped = saved(jumped, "labels")
        if not labels.join(jumped.toDF("row", "new"), "row").where("root <> new").limit(1).count():
            return jumped
        labels = jumped


def likely_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of ``rows`` whose ``row`` is in ``wanted``, and a few others.

    Every wanted number sets one of ``FILTER_BITS`` bits, which go to all tasks,
    8 MB in all.  A join that follows then shuffles little but what it needs.
    """
    bit = F.pmod(F.xxhash64("row"), F.lit(FILTER_BITS))
    own = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    words = wanted.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(own).alias("bits")).toArrow()
    held = np.zeros(FILTER_BITS // 64, np.int64)
    held[words["word"].to_numpy()] = words["bits"].to_numpy()
    test = F.arrow_udf(near_kernel.bit_test(rows.sparkSession.sparkContext.broadcast(held)), "boolean")
    return rows.where(test(bit))


def shared_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes of two texts or more among ``nodes`` (``tree``, ``node``, ``row``), with their number ``n``.

    Texts that are much alike meet in most trees.  Of nodes with the same texts only
    the one in the first tree is returned, since the others have no links to add.
    Sets of texts are told apart by 128 bits of hashes.
    """
    members = [F.bit_xor(F.xxhash64(F.lit(seed), "row")).alias(f"members{seed}") for seed in (1, 2)]
    shared = nodes.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("n"), *members).where("n > 1")
    first = shared.groupBy("n", "members1", "members2").agg(F.min(F.struct("tree", "node")).alias("first"))
    return first.select("first.tree", "first.node", "n")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, target_recall: float = 0.999) -> DataFrame:
    """Groups of near duplicates among ``docs`` (``doc_id``, ``text``).

    Returns for every row its ``doc_id``, ``class_id`` (the smallest id of its
    group), ``copy_id`` (the smallest id with the same text) and ``n_links``, the
    number of different texts at least ``similarity`` alike.  Texts of fewer
    than ``words`` words are compared as a whole; null and blank texts are only
    like their exact copies, and a null text counts as empty.  Repeated rows are
    copies.  An empty table gives an empty result.
    """
    depth = prefix_depth(similarity, target_recall)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    signed = saved(rows.mapInArrow(near_kernel.sign_batches(words, TREES, depth), SIGNED), "signed")
    first = F.min(F.struct("doc_id", "row")).alias("first")
    copies = saved(signed.groupBy("copy_key").agg(first).select("copy_key", F.col("first.row").alias("leader"), F.col("first.doc_id").alias("copy_id")), "copies")

    leaders = signed.select("row", "labels").join(copies.select(F.col("leader").alias("row")), "row", "left_semi")
    nodes = saved(leaders.select("row", F.posexplode("labels").alias("tree", "node")), "nodes")
    shared = saved(shared_nodes(nodes), "shared-nodes")
    # One row for each cell that a text's cell is compared with, its own included.
    cells = (
        nodes.join(shared, ["tree", "node"])
        .withColumn("cells", F.ceil(F.col("n") / CELL).cast("int"))
        .withColumn("cell", F.pmod(F.xxhash64("row"), F.col("cells")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .select("tree", "node", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"), "cell", "row")
    )
    keys = ["tree", "node", "low", "high"]
    met = likely_among(signed.select("row", "shingles", "labels"), nodes.join(shared, ["tree", "node"]).select("row"))
    found = saved(
        cells.join(met, "row")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(near_kernel.verify_batches(similarity), "row long, links long, root long"),
        "verified",
    )
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = components(found.select("row", "root")).join(counts, "row")
    ids = copies.select(F.col("leader").alias("row"), "copy_key", "copy_id")
    grouped = saved(ids.join(groups, "row", "left").withColumn("root", F.coalesce("root", "row")), "groups")
    smallest = saved(grouped.groupBy("root").agg(F.min("copy_id").alias("class_id")), "classes")
    classes = saved(grouped.join(smallest, "root").select("copy_key", "copy_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links")), "copies")
    return signed.select("doc_id", "copy_key").join(classes, "copy_key").select("doc_id", "class_id", "copy_id", "n_links")
