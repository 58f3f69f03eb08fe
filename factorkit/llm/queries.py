"""The corpus operators over whole tables; each query takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorkit.llm import alignment, languages, mixing, near_duplicates, packing, quality_rules, resharding, surrogates, token_counts, toxicity, url_filter, whitening, winnowing
from factorkit.llm.common import documents, saved, word_count

N_SHARDS = 16
TOKEN_LIMIT = 4096
#: Surrogates are repeatable under this key; set CORPUS_SURROGATE_KEY to keep it secret.
SURROGATE_KEY = os.environ.get("CORPUS_SURROGATE_KEY", "corpus-surrogates").encode()


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes from each document, with its source's target."""
    rows = documents(spark, tables_dir).select("doc_id", F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    mixed, targets = mixing.mix(saved(rows, "document-sizes"))
    by_source = targets.select("source", F.col("size").alias("source_size"), "target")
    return mixed.join(by_source, F.col("sources")[0].eqNullSafe(by_source.source)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"
    )


def source_shard(spark: SparkSession, tables_dir: str) -> Column:
    """Documents lie in one shard for each source now: the place of the source in code point order, null last."""
    names = [r.source for r in documents(spark, tables_dir).select("source").distinct().collect()]
    order = {name: i for i, name in enumerate(sorted(n for n in names if n is not None))}
    if not order:
        return F.lit(0)
    places = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    return F.coalesce(places[F.col("source")], F.lit(len(order)))


def reshard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rewritten from one shard a source into 16 shards of nearly equal bytes."""
    docs = documents(spark, tables_dir)
    placed = resharding.reshard(docs, source_shard(spark, tables_dir), N_SHARDS)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "moved",
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 1,024 ids."""
    pieces = packing.pieces(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(pieces).drop("ids")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    counted = token_counts.count_tokens(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.score(docs, model).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are.

    The edit replaces the last quarter of a text by the beginning of the next document.
    """
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, following = winnowing.with_next(docs)
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("_next", F.lead("text").over(following))
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 4)), left(_next, int(n_chars div 4)))")
    rows = rows.withColumn("edited", F.coalesce(edited, F.lit("")))
    rows = rows.withColumn("shared", F.expr("n_chars - n_chars div 4"))
    rows = winnowing.fingerprint(rows, "text", "kept", edited=("edited", "shared", "edited_kept"))
    rows = rows.select(
        "doc_id", "n_chars", "copied", "_part", "_place", "_order",
        F.sha2("edited", 256).alias("edited_sha256"),
        winnowing.hashes("kept").alias("own"),
        winnowing.hashes("edited_kept").alias("changed"),
    )
    return rows.withColumn("_next", F.lead("own").over(following)).where(~F.col("copied")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        winnowing.as_text("own").alias("fingerprint"),
        winnowing.as_text("changed").alias("edited_fingerprint"),
        winnowing.likeness("own", "changed").alias("near_edited"),
        winnowing.likeness("own", "_next").alias("near_next"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether learned quality rules keep it."""
    stats = saved(quality_rules.statistics(documents(spark, tables_dir)), "quality-statistics")
    rules = quality_rules.learn(stats, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    failed = quality_rules.base_failed()
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & quality_rules.verdict(rules)).alias("kept"),
        F.lit("; ".join(" and ".join(map(str, rule)) for rule in rules)).alias("rules"),
    )


def replace_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates; fails if two values share one."""
    rewritten = surrogates.replace_entities(documents(spark, tables_dir), SURROGATE_KEY)
    rewritten = saved(rewritten, "surrogates")
    if surrogates.collisions(rewritten).limit(1).count():
        raise RuntimeError("two values have one surrogate")
    return rewritten.withColumn("n_chars", F.length("text").cast("long")).withColumn("n_replaced", F.size("entities"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: five-word shingles, similarity 0.8 or more."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir))


def identify_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from text, markup, address suffix and host."""
    model = languages.fit_text_model(documents(spark, tables_dir))
    return languages.identify(spark.read.parquet(f"{tables_dir}/pages.parquet"), model)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight leading directions of all embeddings, each of variance 1.

    Entries are taken as whole numbers, in steps of 1/1024, which keeps sums exact.
    ``deviation`` is the squared distance from the mean, times the squared number of vectors.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    vectors = vectors.where(whitening.usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = vectors.select("vec_id", steps.alias("steps")).withColumn("vector", F.col("steps").cast("array<double>"))
    model = whitening.fit(rows)
    apart = F.zip_with("steps", F.lit([int(s) for s in model.sums]).cast("array<long>"), lambda x, s: x * model.n - s)
    rows = rows.withColumn("deviation", F.aggregate(apart, F.lit(0).cast("long"), lambda done, x: done + x * x)).drop("steps")
    return whitening.project(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


#: Parts of sites to leave out or keep, whatever the other rules say of their addresses.
SITE_RULES = [
    url_filter.Rule("net/", url_filter.BLOCK, site=True),
    url_filter.Rule("example.net/en/", url_filter.ALLOW, site=True),
    url_filter.Rule("example.com/de/", url_filter.BLOCK, site=True),
    url_filter.Rule("org/fr/", url_filter.ALLOW, site=True),
]


def judge_page_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address of each web page lets it into the corpus, and by which rule."""
    rules = SITE_RULES + [url_filter.Rule(pattern, url_filter.BLOCK) for pattern in url_filter.UNWANTED]
    judged = url_filter.judge(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url"), rules)
    by_site = F.col("by_site")
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict", F.when(~by_site, F.col("rule")).alias("glob"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover the text of each document, and how usual its links are in the corpus."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    aligned = alignment.align(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.coalesce(F.sha2("groups", 256), F.lit(""))
    return alignment.weigh(aligned.withColumn("groups_sha256", digest).drop("groups"))
