"""Identify the language of web pages by fusing four kinds of evidence.

The text, the language that the markup declares, the address suffix and the
host each say something about a page's language.  What declarations, suffixes
and hosts are worth is read off the pages themselves: grouped sums of the
languages that the texts alone suggest.  A host's prior leans on its domain's,
and that on its suffix's, the more the fewer pages it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorkit.llm import languages_kernel
from factorkit.llm.common import saved, unit_hash
from factorkit.operators._shipping import ship_by_value

ship_by_value(languages_kernel)

#: Letters that count as independent evidence; neighbouring trigrams of one topic are not.
FULL_TEXT = 60.0
#: Pages that a parent's prior weighs as much as.
PRIOR_PAGES = 5.0


@dataclass
class TextModel:
    languages: list[str]
    grams: dict[str, list[float]]
    unseen: list[float]


def fit_text_model(docs: DataFrame, max_rows: int = 20_000, max_grams: int = 50_000) -> TextModel:
    """Trigram likelihoods from ``docs`` (``doc_id``, ``text``, ``lang``).

    At most about ``max_rows`` documents are used, chosen by a seeded hash, and
    the ``max_grams`` most frequent trigrams kept.  Rows without a language are left out.
    """
    known = docs.where(F.col("lang").isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(unit_hash(F.col("doc_id"), seed=6) < F.lit(int(share * (1 << 62)))).select("lang", "text")
    counts = sample.mapInArrow(languages_kernel.count_batches, "lang string, gram string, n long")
    top = (
        counts.groupBy("gram", "lang").agg(F.sum("n").alias("n"))
        .groupBy("gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"), F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "gram").limit(max_grams).collect()
    )
    languages = sorted({lang for r in top for lang in r["by"]})
    table = np.array([[r["by"].get(lang, 0) for lang in languages] for r in top], float).reshape(len(top), len(languages)) + 0.5
    logs = np.log(table / table.sum(axis=0)) if len(top) else table
    unseen = np.log(0.5 / table.sum(axis=0)).tolist() if len(top) else []
    return TextModel(languages, {r["gram"]: v for r, v in zip(top, logs.tolist(), strict=True)}, unseen)


def _softmax(scores: Column) -> Column:
    raised = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _share(sums: Sequence[str], prior: Sequence[Column]) -> Column:
    """Shares of each language among a group's pages, leaning on the group above."""
    total = reduce(lambda a, b: a + b, (F.col(s) for s in sums))
    return F.array(*((F.col(s) + PRIOR_PAGES * p) / (total + PRIOR_PAGES) for s, p in zip(sums, prior, strict=True)))


def identify(pages: DataFrame, model: TextModel) -> DataFrame:
    """Language of every page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``lang``, its ``probability``, ``text_lang``, which the
    text alone suggests, and the ``declared`` language.  Missing addresses,
    declarations or texts count as no evidence; a null page has only its host's.
    """
    n = len(model.languages)
    if not n:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("lang"), F.lit(None).cast("double").alias("probability"), none.alias("text_lang"), none.alias("declared"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1))
    rows = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        declared.alias("declared"),
        F.col("html").cast("string").alias("html"),
    )
    fields = "page_id long, host string, domain string, suffix string, declared string, text_evidence array<double>, n_letters long"
    read = rows.mapInArrow(languages_kernel.likelihood_batches(model.grams, model.unseen), fields)
    text = F.transform("text_evidence", lambda x: x * F.least(F.col("n_letters").cast("double"), F.lit(FULL_TEXT)))
    read = saved(read.withColumn("text_score", text).withColumn("text_share", _softmax(F.col("text_score"))), "page-evidence")

    sums = [f"s{i}" for i in range(n)]
    totals = [F.sum(F.col("text_share")[i]).alias(s) for i, s in enumerate(sums)]
    even = [F.lit(1.0 / n)] * n
    overall = saved(read.agg(*(F.coalesce(t, F.lit(0.0)).alias(s) for t, s in zip(totals, sums, strict=True))), "overall").select(_share(sums, even).alias("overall"))

    def level(key: str, above: str, parents: DataFrame, on: list[str]) -> DataFrame:
        grouped = read.groupBy(*dict.fromkeys([key, *on])).agg(*totals)
        joined = grouped.join(parents, on) if on else grouped.withColumn("_one", F.lit(1)).join(F.broadcast(parents.withColumn("_one", F.lit(1))), "_one")
        return saved(joined.select(key, *[c for c in on if c != key], _share(sums, [F.col(above)[i] for i in range(n)]).alias(f"by_{key}")), f"by-{key}")

    by_suffix = level("suffix", "overall", overall, [])
    by_domain = level("domain", "by_suffix", by_suffix, ["suffix"]).drop("suffix")
    by_host = level("host", "by_domain", by_domain, ["domain"]).drop("domain")
    by_declared = level("declared", "overall", overall, [])

    # A declaration multiplies the odds by how much it changes the overall shares.
    base = overall.first()["overall"]
    evidence = F.transform(
        "text_score",
        lambda x, i: x + F.log(F.get("by_host", i)) + F.log(F.get("by_declared", i)) - F.log(F.get(F.lit(base).cast("array<double>"), i)),
    )
    fused = read.join(by_declared, "declared").join(by_host, "host").withColumn("_chances", _softmax(evidence))
    names = F.lit(model.languages)

    def best(chances: str) -> Column:
        return F.get(names, F.array_position(chances, F.array_max(chances)).cast("int") - 1)

    return fused.select(
        "page_id",
        best("_chances").alias("lang"),
        F.array_max("_chances").alias("probability"),
        best("text_share").alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared"),
    )
