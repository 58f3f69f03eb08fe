"""Task-side parts of the toxicity operator: word stems, and maximum-scoring segments."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = re.compile(r"\w+")
#: A word's evidence lies in itself and in its stems of at least this many letters.
STEM = 4
LONGEST_STEM = 9
#: Words whose evidence a task remembers; beyond it the memory starts anew.
KEPT_WORDS = 200_000
#: Rows of counts that a task hands over at once.
COUNTED_ROWS = 50_000


class Remembered(dict):
    """What a function finds for each word, looked up once per word."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, word: str):
        found = self.find(word)
        if len(word) < 64:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = found
        return found


def nodes(word: str) -> list[str]:
    """The word, marked by a closing $, and its stems; longest first."""
    return [word + "$", *(word[:n] for n in range(min(len(word), LONGEST_STEM), STEM - 1, -1))]


def word_nodes(words: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All nodes of distinct words, and the numbers of each word's own; node 0, the empty one, fills up short rows.

    Nodes are kept in Arrow arrays, since millions of Python strings take several times their memory.
    """
    held = pa.array(words, pa.string())
    size = pc.utf8_length(held)
    stems = [pc.if_else(pc.greater_equal(size, n), pc.utf8_slice_codeunits(held, 0, n), "") for n in range(STEM, LONGEST_STEM + 1)]
    found = pa.concat_arrays([pa.array([""], pa.string()), pc.binary_join_element_wise(held, "$", ""), *stems]).dictionary_encode()
    return found.dictionary, found.indices.to_numpy()[1:].reshape(len(stems) + 1, -1).T


def count_batches(batches):
    """Per class, how many documents and words hold each node; the node '' counts everything."""
    for batch in batches:
        yield from node_counts(batch)
        # Later tasks of this worker need far less, so what Arrow keeps for them goes back.
        pa.default_memory_pool().release_unused()


def node_counts(batch: pa.RecordBatch):
    """The counts of one batch of texts, in pieces."""
    word_of: defaultdict[str, int] = defaultdict(count().__next__)
    texts = [np.array([word_of[w] for w in WORDS.findall((t.as_py() or "").lower())], np.int32) for t in batch["text"]]
    found, held = word_nodes(list(word_of))
    docs, words = np.zeros((2, len(found)), np.int64), np.zeros((2, len(found)), np.int64)
    toxic = np.array(batch["toxic"].to_pylist(), np.int64)
    for text, label in zip(texts, toxic, strict=True):
        docs[label, np.unique(held[np.unique(text)])] += 1
    for label in (0, 1):
        read = np.concatenate([np.zeros(0, np.int32), *(t for t, x in zip(texts, toxic, strict=True) if x == label)])
        np.add.at(words[label], held, np.bincount(read, minlength=len(word_of))[:, None])
        docs[label, 0], words[label, 0] = (toxic == label).sum(), len(read)
    columns = [found, *map(pa.array, (docs[1], docs[0], words[1], words[0]))]
    counted = pa.table(columns, ["node", "toxic_docs", "clean_docs", "toxic_words", "clean_words"])
    yield from counted.to_batches(max_chunksize=COUNTED_ROWS)


def segments(scores: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, in linear time.

    ``scores`` lists the places with a positive score; every other place scores
    ``-drift``.  Segments are (first place, last place, score).  A candidate is
    merged into an earlier one when that raises the earlier one's score.  Each
    remembers the last one before it that began at a lower total, so that no
    search goes over the same candidates again.
    """
    # first, last, total before, total after, the last one that began lower
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, -1
    for place, score in scores:
        before = total - drift * (place - at - 1)
        total, at = before + score, place
        first, left = place, before
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((first, place, left, total, j))
                break
            first, left = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, after - before) for a, b, before, after, _ in found]


def posterior(best: float, n_words: int, base_rate: float) -> float:
    """Chance that a text is toxic, from its best segment.

    Scores are log-likelihood ratios, so the best segment of a clean text follows
    an extreme-value law with scale 1: it reaches ``best`` with probability
    ``1 - exp(-n * exp(-best))``.  That probability bounds the evidence against
    the text being clean, which then meets the base rate.
    """
    p = -math.expm1(-max(1, n_words) * math.exp(-best))
    factor = 1.0 if p >= 1 / math.e else 1 / (-math.e * max(p, 1e-300) * math.log(max(p, 1e-300)))
    odds = factor * base_rate / (1 - base_rate)
    return odds / (1 + odds)


def score_batches(model: dict[str, float], drift: float, base_rate: float, level: float):
    heads = {node[:STEM] for node in model}

    def evidence(word: str) -> float:
        # A word shorter than a stem is its own head, with the closing mark.
        if word[:STEM] not in heads and word + "$" not in model:
            return 0.0
        return next((model[n] for n in nodes(word) if n in model), 0.0)

    def run(batches):
        known = Remembered(evidence)
        for batch in batches:
            scores, passages = [], []
            for text in (t.as_py() for t in batch["text"]):
                words = WORDS.findall((text or "").lower())
                scored = [(i, known[words[i]]) for i in compress(count(), map(known.__getitem__, words))]
                found = segments(scored, drift)
                scores.append(posterior(max((s for *_, s in found), default=0.0), len(words), base_rate))
                significant = [x for x in found if len(words) * math.exp(-x[2]) < level]
                spans = [m.span() for m in WORDS.finditer(text.lower())] if significant else []
                passages.append([{"start": spans[a][0], "end": spans[b][1], "evidence": s} for a, b, s in significant])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
            names = [c for c in batch.schema.names if c != "text"]
            columns = [*(batch[c] for c in names), pa.array(scores, pa.float64()), pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "score", "passages"])

    return run
