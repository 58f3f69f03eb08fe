"""A training corpus from raw documents: filter, deduplicate, anonymise, mix and pack.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the
stage before it kept, and returns them with its decisions applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorkit.llm import mixing, near_duplicates, packing, surrogates, toxicity
from factorkit.llm.common import DOCUMENT_COLUMNS, documents, saved, word_count
from factorkit.llm.queries import SURROGATE_KEY, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a significant toxic passage."""
    docs = docs.select(DOCUMENT_COLUMNS)
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = toxicity.score(docs.withColumn("body", F.col("text")), model)
    return scored.where(F.col("score") < toxicity.THRESHOLD).withColumnRenamed("body", "text").select(DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows go by a hash of their id and text, since ids may be missing or repeated.
    Of rows that agree in both, one stays.
    """
    rows = docs.select(*DOCUMENT_COLUMNS, F.xxhash64("doc_id", "text").alias("row_key"))
    groups = near_duplicates.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"))
    by_key = groups.groupBy(F.col("doc_id").alias("row_key")).agg(F.count(F.lit(1)).alias("n"), F.bool_or(F.col("doc_id") == F.col("class_id")).alias("stays"))
    # The few rows that go or are repeated are stored on their own, so that joining them moves no texts.
    others = saved(by_key.where("n > 1 or not stays"), "repeated-documents")
    once = rows.join(others, "row_key", "left_anti")
    return once.union(rows.join(others.where("stays"), "row_key", "left_semi").dropDuplicates(["row_key"])).select(DOCUMENT_COLUMNS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    rewritten = surrogates.replace_entities(docs.select(DOCUMENT_COLUMNS), SURROGATE_KEY)
    return rewritten.withColumn("n_chars", F.length("text").cast("long")).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; repeated ones are repeated rows."""
    rows = docs.select(*DOCUMENT_COLUMNS, F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    mixed, _ = mixing.mix(rows)
    return mixed.withColumn("_", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select(DOCUMENT_COLUMNS)


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents in windows of 1,024 ids."""
    return packing.pack(packing.pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"))).drop("ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each one's result is stored for the next."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
