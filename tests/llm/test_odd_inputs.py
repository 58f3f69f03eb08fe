"""Inputs that are rare but must not end a job or change what it finds; all texts are made up."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from factorkit.llm import near_duplicates, surrogates, toxicity, winnowing
from factorkit.llm.toxicity_kernel import segments


def labelled(spark, texts):
    """The first half is labelled toxic, the rest clean."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs, docs.select("doc_id", (F.col("doc_id") < len(texts) // 2).cast("int").alias("toxic"))


def test_toxicity_without_documents_or_words_finds_nothing(spark):
    docs, labels = labelled(spark, ["you zorgak"] * 20 + ["a quiet harbour"] * 20)
    assert toxicity.fit(docs.limit(0), labels).scores == {}
    for texts in ([" \n"] * 20 + ["a quiet harbour"] * 20, ["you zorgak"] * 20 + [None] * 20):
        docs, labels = labelled(spark, texts)
        model = toxicity.fit(docs, labels)
        assert model.scores == {}
        assert toxicity.score(docs, model).where(F.col("score") >= toxicity.THRESHOLD).count() == 0


def test_segment_search_takes_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        # Each score is a little lower than the loss before it, so that no segments merge.
        segments([(2 * i, 1.0) for i in range(n)], 1.5)
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 40 * max(seconds(8_000), 0.002)


def test_signs_and_other_numbers_are_left_alone(spark):
    kept = ["write to _@-.com now", "ISBN 9783161484100", "order 4111111111111112", "see example.org/item/1234567890123456"]
    rows = spark.createDataFrame([(t,) for t in [*kept, "card 4111111111111111", "card 4111 1111 1111 1111"]], "text string")
    done = [r.text for r in surrogates.replace_entities(rows, b"key").collect()]
    assert done[:4] == kept
    assert "1111" not in done[4] and done[5].replace(" ", "") == done[4].replace(" ", "")


def test_only_a_changed_part_is_hashed_anew(spark):
    texts = ["", " ", "ab", "abcd efgh", "🙂 smile 🙂🙂 and more text 🙂 to the end of it", "the old harbour keeps its boats " * 3, " " * 30 + "x"]
    rows = [(a, a[: len(a) - len(a) // 4] + b[: len(a) // 4], len(a) - len(a) // 4) for a in texts for b in texts]
    docs = spark.createDataFrame(rows, "a string, b string, same int")
    apart = winnowing.fingerprint(winnowing.fingerprint(docs, "a", "x"), "b", "y").select("x", "y").collect()
    assert winnowing.fingerprint(docs, "a", "x", edited=("b", "same", "y")).select("x", "y").collect() == apart


def test_a_run_never_begins_inside_a_character(spark):
    rows = spark.createDataFrame([("🙂bcdefghijklm",), ("xbcdefghijklm",)], "t string")
    places = winnowing.fingerprint(rows, "t", "kept").select(F.size("kept").alias("n"), winnowing.places("kept").alias("p")).collect()
    assert all(x.place <= 9 - 1 for r in places for x in r.p)


def test_filter_of_bounded_size_loses_no_row(spark):
    rows = spark.range(20_000).toDF("row")
    wanted = rows.where("row % 7 = 0")
    found = {r.row for r in near_duplicates.likely_among(rows, wanted).collect()}
    assert {r.row for r in wanted.collect()} <= found and len(found) < 3000
    assert near_duplicates.likely_among(rows, wanted.limit(0)).count() == 0


def test_nodes_with_the_same_texts_are_compared_once(spark):
    trees = {0: [(7, 1), (7, 2), (8, 3)], 1: [(5, 1), (5, 2), (5, 3)], 2: [(6, 1), (6, 2), (9, 3)], 3: [(4, 3), (4, 2), (4, 1)]}
    nodes = spark.createDataFrame([(t, n, r) for t, found in trees.items() for n, r in found], "tree int, node long, row long")
    assert sorted(tuple(r) for r in near_duplicates.shared_nodes(nodes).collect()) == [(0, 7, 2), (1, 5, 3)]
