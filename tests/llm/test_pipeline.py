"""Every stage of the corpus pipeline on odd rows, and the operators beside columns named like their own."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from factorkit.llm import mixing, packing, resharding, surrogates
from factorkit.llm.common import DOCUMENT_COLUMNS

WORDS = "the old harbour keeps its boats under grey roofs while seven gulls count slow waves beside a quiet stone wall".split()
CLASHES = "score passages entities size shard slot moved repeats batch row order_hash group_key row_key n".split()


def text(seed: int) -> str:
    """Forty words that differ from one seed to the next; made up for the tests."""
    return " ".join(f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{(seed * 31 + i) % 97}" for i in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(i), "en", "web" if i % 3 else "books", 0) for i in range(30)]
    rows += [(5, text(5), "en", "web", 0)] * 2  # a repeated row
    rows += [(None, text(100), None, None, None), (None, text(101), None, "web", 1), (None, text(100), None, None, None)]
    rows += [(7, text(200), "en", "web", 0), (40, text(8) + " more", "en", "web", 0)]  # a repeated id, a near copy
    rows += [(50, None, None, None, None), (51, "", "en", "web", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.select("*", *(F.lit("other").alias(c) for c in CLASHES))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 0) for i in range(30)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_one_document_of_each_group_stays(spark, docs, tables):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tables).collect()
    texts = Counter(r.text for r in kept if r.text)
    distinct = {text(i) for i in (*range(30), 100, 101, 200)} - {text(8)}
    assert all(texts[t] == 1 for t in distinct)
    assert texts[text(8)] + texts[text(8) + " more"] == 1
    assert sum(not r.text for r in kept) == 1
    assert len(kept) == len(distinct) + 2


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_documents(spark, docs, tables, name, stage):
    done = stage(spark, docs, tables)
    assert done.columns == DOCUMENT_COLUMNS
    assert done.count() > 0
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_clean_documents_without_an_id_pass_the_filter(spark, docs, tables):
    assert corpus_pipeline.drop_toxic(spark, docs, tables).count() == docs.count()


def test_packing_keeps_every_row(spark, docs, tables):
    packed = corpus_pipeline.pack_windows(spark, docs, tables)
    assert packed.where("start = 0").count() == docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    assert corpus_pipeline.pack_windows(spark, docs.limit(0), tables).count() == 0


def test_batches_stay_even_without_ids(spark):
    alike = spark.range(5000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a b c").alias("text"))
    packed = packing.pack(packing.pieces(alike, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    sizes = packed.groupBy(F.shiftright("sequence_id", 32).alias("batch")).count().collect()
    assert len(sizes) == 4 and max(r["count"] for r in sizes) < 1.2 * 5000 / 4


def test_operators_replace_columns_named_like_their_own(spark, docs):
    sized = docs.withColumns({"sources": F.array("source"), "size": F.length(F.coalesce("text", F.lit("")))})
    assert mixing.mix(sized.withColumn("size", F.col("size").cast("long")))[0].count() == docs.count()
    assert resharding.reshard(docs, F.lit(0), 3).count() == docs.count()
    assert surrogates.replace_entities(docs, b"key").select("entities.kind").count() == docs.count()
