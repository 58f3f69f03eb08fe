"""Find toxic passages by maximum-scoring segment search.

Each word scores the log of how much likelier it is in toxic than in clean
documents, smoothed by a Dirichlet prior that follows the whole sample; a word
never seen takes the score of its longest known stem, which covers inflected
insults.  Words without evidence score slightly below zero.  One linear scan
then finds every maximal scoring passage, and an extreme-value law turns the
best one into a probability that does not grow with mere length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorkit.llm import toxicity_kernel
from factorkit.llm.common import unit_hash
from factorkit.operators._shipping import ship_by_value

ship_by_value(toxicity_kernel)

THRESHOLD = 0.7
PASSAGES = "array<struct<start: int, end: int, evidence: double>>"


def held_out(doc_id: Column) -> Column:
    """Documents whose labels training never sees: a third, by the CRC-32 of the id's digits."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


@dataclass
class Model:
    """Positive log-odds of words and stems, the loss per other word, and the share of toxic documents."""

    scores: dict[str, float] = field(default_factory=dict)
    drift: float = 0.01
    base_rate: float = 0.1


def fit(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, prior_words: float = 1000.0, least_evidence: float = 12.0
) -> Model:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) that are not held out.

    At most about ``max_rows`` labelled documents are used, chosen by a seeded
    hash.  A word or stem counts when its documents' log-likelihood ratio against
    the base rate reaches ``least_evidence``.  Rows without a label are left out;
    without any toxic or clean label, or words in either kind of document, the
    model has no words and finds nothing.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    )
    share = min(1.0, max_rows / max(1, usable.count()))
    sample = usable.where(unit_hash(F.col("doc_id"), seed=3) < F.lit(int(share * (1 << 62)))).dropDuplicates(["doc_id"])
    counts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
        .mapInArrow(
            toxicity_kernel.count_batches,
            "node string, toxic_docs long, clean_docs long, toxic_words long, clean_words long",
        )
        .groupBy("node")
        .agg(*(F.sum(c).alias(c) for c in ("toxic_docs", "clean_docs", "toxic_words", "clean_words")))
        .where((F.col("node") == "") | (F.col("toxic_docs") >= 3))
    )
    base = sample.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    if not base.n or not base.toxic or base.toxic == base.n:
        return Model()
    rate = base.toxic / base.n
    t, c = F.col("toxic_docs"), F.col("clean_docs")
    ratio = t * F.log(t / ((t + c) * rate)) + F.when(c > 0, c * F.log(c / ((t + c) * (1 - rate)))).otherwise(0.0)
    telling = counts.where((F.col("node") == "") | (t / (t + c) > rate) & (ratio >= least_evidence)).collect()
    total = next((r for r in telling if r.node == ""), None)
    if total is None or not total.toxic_words or not total.clean_words:
        return Model(base_rate=rate)
    scores, mass = {}, 0
    for r in telling:
        prior = prior_words * (r.toxic_words + r.clean_words) / (total.toxic_words + total.clean_words)
        toxic = (r.toxic_words + prior) / (total.toxic_words + prior_words)
        clean = (r.clean_words + prior) / (total.clean_words + prior_words)
        # Evidence from few clean words is uncertain; two standard errors are taken off.
        score = math.log(toxic / clean) - 2 * math.sqrt(1 / (r.toxic_words + prior) + 1 / (r.clean_words + prior + 1))
        if r.node and score > 2:
            scores[r.node] = score
            mass += r.toxic_words * r.node.endswith("$")
    return Model(scores, max(0.005, -math.log(1 - min(0.5, mass / total.toxic_words))), rate)


def score(docs: DataFrame, model: Model, level: float = 0.01) -> DataFrame:
    """Add ``score`` (0 to 1) and the significant ``passages`` of every whole text.

    Passages are character ranges with their evidence; fewer than ``level`` of
    them are expected by chance in a clean text.  The column ``text`` is not
    returned, and columns named ``score`` or ``passages`` are replaced.  Null and
    empty texts score a little below the base rate's share.
    """
    docs = docs.drop("score", "passages")
    others = [f for f in docs.schema.fields if f.name != "text"]
    schema = docs.select(*(f.name for f in others), F.lit(0.0).alias("score"), F.lit(None).cast(PASSAGES).alias("passages")).schema
    run = toxicity_kernel.score_batches(model.scores, model.drift, model.base_rate, level)
    return docs.mapInArrow(run, schema)
