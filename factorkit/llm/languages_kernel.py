"""Task-side parts of language identification: visible text of a page, and letter-trigram counts."""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa

HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript)\b[^>]*>.*?</\1\s*>", re.S | re.I)
TAG = re.compile(r"<[^>]*>")
WORDS = re.compile(r"[^\W\d_]+")
KEPT_WORDS = 200_000


def visible_text(page: str) -> str:
    return html.unescape(TAG.sub(" ", HIDDEN.sub(" ", page)))


def trigrams(word: str) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + 3] for i in range(len(marked) - 2)]


def count_batches(batches):
    """Letter trigrams by language, for texts with ``lang``."""
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            own = counts.setdefault(lang, Counter())
            for word, n in Counter(WORDS.findall((text or "").lower())).items():
                for gram in trigrams(word):
                    own[gram] += n
        rows = [(lang, gram, n) for lang, own in counts.items() for gram, n in own.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))],
            ["lang", "gram", "n"],
        )


def likelihood_batches(grams: dict[str, list[float]], unseen: list[float]):
    """Replaces ``html`` by the mean log-likelihood of its trigrams in each language, and their number."""
    table = {g: np.array(v) for g, v in grams.items()}
    other = np.array(unseen)

    def run(batches):
        words: dict[str, np.ndarray] = {}
        for batch in batches:
            means, sizes = [], []
            for page in batch["html"].to_pylist():
                total, n = np.zeros(len(other)), 0
                for word, times in Counter(WORDS.findall(visible_text(page or "").lower())).items():
                    known = words.get(word)
                    if known is None:
                        if len(words) > KEPT_WORDS:
                            words.clear()
                        known = words[word] = sum((table.get(g, other) for g in trigrams(word)), np.zeros(len(other)))
                    total = total + times * known
                    n += times * len(word)
                means.append((total / max(1, n)).tolist())
                sizes.append(n)
            names = [c for c in batch.schema.names if c != "html"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(means, pa.list_(pa.float64())), pa.array(sizes, pa.int64())],
                [*names, "text_evidence", "n_letters"],
            )

    return run
