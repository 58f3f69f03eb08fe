"""Learn an ordered list of readable quality rules, with DataFrame operations only.

Sequential covering: a rule starts empty and takes the threshold condition that
gains most in telling bad documents from good ones, again and again, on two
thirds of the labelled documents.  On the other third it is pruned, by dropping
last conditions for as long as that does not make it worse.  Documents that a
rule covers are set aside before the next rule is learned.  The finished list is
one Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorkit.llm.common import unit_hash

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
#: Ratios the rules may use, from the columns of :func:`statistics`.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "digits_share": "n_digits / greatest(word_chars, 1)",
    "shouts_per_word": "n_shouts / greatest(n_words, 1)",
    "n_words": "double(n_words)",
}


def statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text (``doc_id``, ``text``); null and blank texts have no words.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text.
    """
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    words = F.when(F.col("_body") == "", F.array().cast("array<string>")).otherwise(F.split("_body", r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    rows = docs.select("doc_id", "text", trimmed.alias("_body")).withColumns({"_words": words, "_lines": lines})
    rows = rows.withColumn(
        "_windows",
        F.expr("slice(transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2))), 1, greatest(size(_words) - 2, 0))"),
    )
    # Only texts with a repeated window go through the sort that finds where they are.
    rows = rows.withColumn(
        "_sorted",
        F.expr("if(size(array_distinct(_windows)) < size(_windows), sort_array(transform(_windows, (h, i) -> struct(h as h, i as i))), null)"),
    ).withColumn(
        "_places",
        F.expr(
            "sort_array(transform(filter(_sorted, (x, i) -> x.h <=> get(_sorted, i - 1).h or x.h <=> get(_sorted, i + 1).h), x -> x.i))"
        ),
    )
    covered = "aggregate(transform(_places, (p, i) -> least(3, coalesce(get(_places, i + 1) - p, 3))), 0L, (n, x) -> n + x)"
    return rows.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.expr(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count("_body", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("_body", F.lit("[0-9]")).cast("long").alias("n_digits"),
        F.regexp_count("_body", F.lit("!+")).cast("long").alias("n_shouts"),
    )


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def learn(
    stats: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    steps: int = 40,
    max_conditions: int = 3,
    max_rules: int = 8,
    least_precision: float = 0.9,
) -> list[Rule]:
    """Rules for bad documents, from ``labels`` (``doc_id``, ``quality`` 1 good or 0 bad).

    At most about ``max_rows`` labelled documents are used, chosen by a seeded
    hash.  Thresholds lie halfway between ``steps`` quantiles of each feature.  A rule is kept
    if ``least_precision`` of the held-back documents it covers are bad.  Without
    bad or good documents there are no rules.
    """
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(F.col("quality").isin(0, 1))
    share = min(1.0, max_rows / max(1, usable.count()))
    sample = usable.where(unit_hash(F.col("doc_id"), seed=11) < F.lit(int(share * (1 << 62)))).dropDuplicates(["doc_id"])
    rows = (
        stats.where(~base_failed())
        .join(F.broadcast(sample), "doc_id")
        .withColumn("prune", unit_hash(F.col("doc_id"), seed=12) % 3 == 0)
        .persist()
    )
    names = list(FEATURES)
    marks = rows.agg(*(F.percentile_approx(F.expr(FEATURES[f]), [i / steps for i in range(steps + 1)]) for f in names)).first()
    values = {f: sorted(set(m or [])) for f, m in zip(names, marks, strict=True)}
    thresholds = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}
    cells = F.explode(F.array(*(_cell(f, t) for f, t in thresholds.items() if t)))
    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules and any(thresholds.values()):
        rule = _grow(left.where(~F.col("prune")), cells, thresholds, max_conditions)
        rule = _prune(left.where("prune"), rule, least_precision)
        if not rule:
            break
        rules.append(rule)
        left = left.where(~holds(rule))
    rows.unpersist()
    return rules


def _cell(feature: str, thresholds: list[float]) -> Column:
    """The feature's name and how many of its thresholds lie below its value."""
    value = F.expr(FEATURES[feature])
    below = F.filter(F.lit(thresholds).cast("array<double>"), lambda threshold: threshold < value)
    return F.struct(F.lit(feature).alias("feature"), F.size(below).alias("step"))


def _grow(rows: DataFrame, cells: Column, thresholds: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until no good document is covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        counts = (
            rows.where(holds(rule))
            .select("quality", cells.alias("cell"))
            .groupBy("cell.feature", "cell.step")
            .agg(F.sum(1 - F.col("quality")).alias("bad"), F.sum("quality").alias("good"))
            .collect()
        )
        by: dict[str, dict[int, tuple[int, int]]] = {}
        for r in counts:
            by.setdefault(r.feature, {})[r.step] = r.bad, r.good
        if not by:
            break
        bad, good = (sum(x[k] for x in next(iter(by.values())).values()) for k in (0, 1))
        if not bad or not good:
            break
        best: tuple[float, Condition] | None = None
        for feature, steps in sorted(by.items()):
            b = g = 0
            for i, threshold in enumerate(thresholds[feature]):
                b, g = b + steps.get(i, (0, 0))[0], g + steps.get(i, (0, 0))[1]
                for above, p, n in ((False, b, g), (True, bad - b, good - g)):
                    gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0.0
                    if gain > 0 and (best is None or gain > best[0]):
                        best = gain, Condition(feature, above, threshold)
        if best is None:
            break
        rule += (best[1],)
    return rule


def _prune(rows: DataFrame, rule: Rule, least_precision: float) -> Rule:
    """The beginning of a rule that is worth most on held-back documents; none if all are too imprecise."""
    if not rule:
        return ()
    heads = [rule[:n] for n in range(1, len(rule) + 1)]
    sums = rows.agg(
        *(F.coalesce(F.sum(F.when(holds(h), value)), F.lit(0)) for h in heads for value in (1 - F.col("quality"), F.col("quality")))
    ).first()
    worth = [((bad - good) / (bad + good), bad, -n) for n, (bad, good) in enumerate(zip(sums[::2], sums[1::2], strict=True)) if bad + good]
    if not worth:
        return ()
    value, _, n = max(worth)
    return heads[-n] if (value + 1) / 2 >= least_precision else ()


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects: the rules as one ordered conditional expression."""
    if not rules:
        return F.lit(True)
    first, *others = rules
    return reduce(lambda when, rule: when.when(holds(rule), False), others, F.when(holds(first), False)).otherwise(True)
