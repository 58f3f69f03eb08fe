"""Flows, hash cuts, source mixing and resharding."""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql import functions as F

from factorkit.llm import mixing, resharding
from factorkit.llm.flow import min_cost_flow


def test_flow_is_largest_and_cheapest():
    arcs = [("s", "a", 3, 1), ("s", "b", 2, 0), ("a", "t", 2, 0), ("b", "t", 3, 2), ("a", "b", 2, 0)]
    flow = min_cost_flow(arcs, "s", "t")

    def balanced(f):
        return f[0] == f[2] + f[4] and f[1] + f[4] == f[3]

    every = [f for f in product(*(range(c + 1) for *_, c, _ in arcs)) if balanced(f)]
    best = min(every, key=lambda f: (-f[0] - f[1], sum(x * a[3] for x, a in zip(f, arcs))))
    assert balanced(flow) and flow[0] + flow[1] == best[0] + best[1]
    assert sum(x * a[3] for x, a in zip(flow, arcs)) == sum(x * a[3] for x, a in zip(best, arcs))


def test_quotas_stop_at_three_times_a_source(spark):
    def quotas(sizes):
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        return {r.source: r.target for r in mixing.quotas(rows).collect()}

    assert quotas({"a": 100, "b": 10, None: 10}) == {"a": 60.0, "b": 30.0, None: 30.0}
    assert quotas({}) == {}
    assert quotas({"b": 0, "a": 0}) == {"a": 0.0, "b": 0.0}
    # Weights go by the place in the whole table, whichever partition a source is in.
    assert quotas({f"{i:04}": 600 for i in range(900)}) == {f"{i:04}": 300.0 * (1 + i % 3) for i in range(900)}


def test_first_rows_are_the_longest_run_that_fits(spark):
    r = random.Random(8)
    rows = [(r.choice("abc"), r.choice([r.getrandbits(62), r.getrandbits(9), 77 << 50]), r.randint(0, 9)) for _ in range(700)]
    totals = {"a": 0, "b": 411, "c": 10_000, "d": 5}
    got = mixing.first_rows(
        spark.createDataFrame(rows, "group_key string, order_hash long, size long"),
        spark.createDataFrame(list(totals.items()), "group_key string, total long"),
    ).collect()
    assert sorted(x.group_key for x in got) == ["a", "b", "c"]
    for x in got:
        own = [(h, n) for g, h, n in rows if g == x.group_key]
        runs = {edge: sum(n for h, n in own if h < edge) for edge in {0, 1 << 62, *(h for h, _ in own)}}
        assert x.reached == sum(n for h, n in own if h < x.below)
        assert x.reached == max(n for n in runs.values() if n <= totals[x.group_key])


def test_any_number_of_sources_can_be_mixed(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "array(concat('site', id % 20000)) as sources", "1 + id % 7 as size")
    mixed, targets = mixing.mix(docs)
    taken = mixed.groupBy(F.col("sources")[0].alias("source")).agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.count("*").alias("n"))
    off = taken.join(targets, "source").agg(F.sum("n").alias("n"), F.max(F.abs(F.col("taken") - F.col("target"))).alias("most")).first()
    # A source has three documents here, so that its words can miss the target by one document.
    assert off.n == 60_000 and off.most <= 7.5


def test_mix_meets_targets_with_overlapping_sources(spark):
    rows = [(i, ["x"] if i % 3 else ["x", "y"], 1 + i % 7) for i in range(600)]
    rows += [(1000, None, 5), (1001, [None], 5), (None, ["y"], 3), (5, ["x"], 6)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    mixed, targets = mixing.mix(docs, {"x": 500.0, "y": 900.0, None: 15.0})
    got = mixed.collect()
    assert len(got) == len(rows) and all(0 <= r.repeats <= 3 for r in got)
    assert abs(sum(r.repeats * r["size"] for r in got) - 1415) < 15
    assert {r.repeats for r in got if r.doc_id == 1000} == {0}
    assert {r.repeats for r in got if r.doc_id == 1001} == {3}
    assert sorted(map(str, mixing.mix(docs, targets)[0].collect())) == sorted(map(str, got))
    assert mixing.mix(docs.limit(0))[0].count() == 0


def test_shards_are_even_and_few_bytes_move(spark):
    rows = [(i, "é" * (i % 50), i % 3 if i % 5 else 0) for i in range(900)] + [(7, None, 1), (7, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old int")
    got = resharding.reshard(docs, F.col("old"), 4).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((i, t or "") for i, t, _ in rows)
    sizes = {s: sum(r["size"] for r in got if r.shard == s) for s in range(4)}
    total = sum(sizes.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * total
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    old = [sum(r["size"] for r in got if r.old == i) for i in range(3)]
    least = sum(max(0, n - total / 4) for n in old)
    assert sum(r["size"] for r in got if r.moved) < least + 0.05 * total
    assert resharding.reshard(docs.limit(0), F.col("old"), 4).count() == 0
