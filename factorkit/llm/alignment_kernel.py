"""Task-side parts of tokenizer alignment: two encodings, shared token ends, and overlapping tokens."""

from __future__ import annotations

import base64
import sys
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorkit.llm.packing_kernel import LONG_SPACE, SPLIT

#: Bytes of text aligned at once, which bounds a task's working memory; a longer text goes alone.
CHUNK_BYTES = 1_000_000
#: Of the shorter list, so many ends lie between two that are found by galloping.
STRIDE = 32
#: Bits of a pair that hold the second tokenizer's id.
ID_BITS = 32


def gallop(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the rising ``keys``, how many of the rising ``ends`` are smaller; the last ones are equal.

    Every ``STRIDE``-th key is looked for in steps that double, away from the
    place that its rank suggests.  Keys in between lie between what was found,
    and halving finishes all of them together.
    """
    n, m = len(keys), len(ends)
    marks = np.arange(0, n, STRIDE)
    at = marks * m // n
    low, high = np.zeros(len(marks), np.int64), np.full(len(marks), m)
    behind = ends[at] < keys[marks]
    for way, rows in ((1, np.flatnonzero(behind)), (-1, np.flatnonzero(~behind))):
        step = 1
        while len(rows):
            to = at[rows] + way * step
            smaller = np.where(to < 0, True, ends[np.clip(to, 0, m - 1)] < keys[marks[rows]]) & (to < m)
            low[rows] = np.where(smaller, np.maximum(to + 1, 0), low[rows])
            high[rows] = np.where(smaller, high[rows], np.minimum(to, m))
            rows = rows[smaller == (way > 0)]
            step *= 2
    marked = halve(keys[marks], ends, low, high)
    return halve(keys, ends, np.repeat(marked, STRIDE)[:n], np.repeat(np.append(marked[1:], m), STRIDE)[:n])


def halve(keys: np.ndarray, ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How many ``ends`` are smaller than each key, known to lie between ``low`` and ``high``."""
    low, high = low.copy(), high.copy()
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        smaller = (ends[np.minimum(middle, len(ends) - 1)] < keys) & (middle < high)
        low = np.where(smaller, middle + 1, low)
        high = np.where(smaller, high, middle)
    return low


def overlaps(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From two tokenizations' ends over one text: for each token of ``short``, whether its end is
    shared, the first token of ``long`` that it overlaps, and how many it overlaps."""
    before = gallop(short, long)
    shared = long[before] == short
    first = np.append(0, (before + shared)[:-1])
    return shared, first, before - first + 1


class Tokenizers:
    """A byte-level BPE rank file and a sentencepiece model, with the bytes of each of their tokens."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        size = self.pieces.get_piece_size()
        tokens = dict(zip(ranks.values(), ranks, strict=True))
        self.bytes_a = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes_b = [
            bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(size)))
        ]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        # What follows an id in the written groups: nothing, or one of three separators.
        self.written = [f"{i}{mark}" for i in range(max(len(self.bytes_a), size)) for mark in ("", ",", "|", ";")]

    def encode_a(self, text: str) -> np.ndarray:
        """Ids of a text; the library gives up on very long white space, which is a token run of its own."""
        out, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
            # The split leaves the last character of a run to the text that follows.
            end = run.end() - (run.end() < len(text))
            out += [self.ranks.encode_to_numpy(text[at : run.start()], disallowed_special=())]
            out += [np.array(self.ranks._encode_single_piece(text[run.start() : end]), np.uint32)]
            at = end
        return np.concatenate([*out, self.ranks.encode_to_numpy(text[at:], disallowed_special=())])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by both tokenizers; both are empty where a tokenizer's bytes differ from the text."""
        a = [self.encode_a(" " + t) for t in texts]
        b = [np.array(ids, np.int64) for ids in self.pieces.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            same = text and all(
                b"".join(map(table.__getitem__, ids[i].tolist())) == whole for ids, table in ((a, self.bytes_a), (b, self.bytes_b))
            )
            if not same:
                a[i] = b[i] = np.zeros(0, np.int64)
        return a, b


def tokenizers(ranks_path: str, pieces_path: str) -> Tokenizers:
    """The worker's tokenizers, which its tasks share."""
    home = sys.modules.setdefault("_factorkit_alignment_state", ModuleType("_factorkit_alignment_state"))
    if getattr(home, "paths", None) != (ranks_path, pieces_path):
        home.tokenizers, home.paths = Tokenizers(ranks_path, pieces_path), (ranks_path, pieces_path)
    return home.tokenizers


def align(both: Tokenizers, texts: list[str]) -> dict[str, list]:
    """Counts, written groups and distinct linked pairs of each text.

    All texts are laid out as one, since a text's end is shared by both of its
    tokenizations, so no group or link crosses it.
    """
    encoded = both.encode(texts)
    counts = np.array([[len(ids) for ids in side] for side in encoded])
    a, b = (np.concatenate([*side, np.zeros(0)]).astype(np.int64) for side in encoded)
    out = {"n_a": counts[0], "n_b": counts[1], "n_groups": np.zeros(len(texts), np.int64), "n_links": np.zeros(len(texts), np.int64)}
    held = np.flatnonzero(counts[0])
    empty = np.zeros(0, np.int64)
    groups, pairs, times = [None] * len(texts), [empty] * len(texts), [empty] * len(texts)
    if len(held):
        ends_a, ends_b = np.cumsum(both.lengths_a[a]), np.cumsum(both.lengths_b[b])
        swapped = len(b) < len(a)
        short, long = (b, a) if swapped else (a, b)
        shared, first, n = overlaps(*((ends_b, ends_a) if swapped else (ends_a, ends_b)))
        starts = np.cumsum(counts[int(swapped)][held]) - counts[int(swapped)][held]
        out["n_groups"][held], out["n_links"][held] = np.add.reduceat(shared.astype(np.int64), starts), np.add.reduceat(n, starts)

        links = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
        pair = (long[links], np.repeat(short, n)) if swapped else (np.repeat(short, n), long[links])
        size_a, size_b = len(both.bytes_a), len(both.bytes_b)
        text = np.repeat(np.arange(len(held)), out["n_links"][held])
        distinct, many = np.unique((text * size_a + pair[0]) * size_b + pair[1], return_counts=True)
        cuts = np.searchsorted(distinct, np.arange(1, len(held)) * size_a * size_b)
        distinct = (distinct // size_b % size_a << ID_BITS) | distinct % size_b
        last_short = np.flatnonzero(shared)
        last = (last_short, (first + n - 1)[last_short])
        written = write_groups(both, a, b, *(last[::-1] if swapped else last), counts[:, held])
        for i, *parts in zip(held, written, np.split(distinct, cuts), np.split(many, cuts), strict=True):
            groups[i], pairs[i], times[i] = parts
    return out | {"groups": groups, "pairs": pairs, "times": times}


def write_groups(both: Tokenizers, a, b, last_a, last_b, counts) -> list[str]:
    """Groups as text, ``a1,a2|b1;a3|b2,b3``; ``last_a`` and ``last_b`` are the places of each group's last tokens."""
    marks_a, marks_b = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
    marks_a[last_a], marks_b[last_b] = 2, 3
    marks_b[np.cumsum(counts[1]) - 1] = 0
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    tokens = np.empty(len(a) + len(b), np.int64)
    # Tokens of one side are moved back by all those of the other side that come before their group.
    tokens[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = a * 4 + marks_a
    tokens[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = b * 4 + marks_b
    words, ends = list(map(both.written.__getitem__, tokens.tolist())), np.cumsum(counts.sum(axis=0)).tolist()
    return ["".join(words[start:end]) for start, end in zip([0, *ends], ends, strict=False)]


def align_batches(ranks_path: str, pieces_path: str):
    """Replaces ``text`` by what :func:`align` finds."""

    def lists(rows: list[np.ndarray], kind) -> pa.Array:
        offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*rows, np.zeros(0, np.int64)]).astype(kind)))

    def run(batches):
        both = tokenizers(ranks_path, pieces_path)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (size == 0 or size + len(texts[end]) <= CHUNK_BYTES):
                    size += len(texts[end]) + 1
                    end += 1
                found = align(both, texts[start:end])
                kept = [c for c in batch.schema.names if c != "text"]
                columns = [*(batch[c][start:end] for c in kept), *(pa.array(found[c]) for c in ("n_a", "n_b", "n_groups", "n_links"))]
                columns += [pa.array(found["groups"], pa.string()), lists(found["pairs"], np.int64), lists(found["times"], np.int32)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *found])
                start = end

    return run


def weigh_batches(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Sums the counts of each row's links, as far as their pair is among the sorted ``pairs``.

    ``best`` marks the pairs whose links count as best.  All other pairs of a row
    are returned in ``others``.
    """
    # A pair above all others, so that each search ends at some pair.
    pairs, counts, best = np.append(pairs, np.iinfo(np.int64).max), np.append(counts, 0), np.append(best, False)

    def run(batches):
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["pairs"]).to_numpy(zero_copy_only=False))
            keys, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            at = np.searchsorted(pairs, keys)
            known = pairs[at] == keys
            n_best, count_sum = np.zeros((2, len(batch)), np.int64)
            np.add.at(n_best, rows, times * (known & best[at]))
            np.add.at(count_sum, rows, times * counts[at] * known)
            offsets = np.append(0, np.cumsum(np.bincount(rows[~known], minlength=len(batch)))).astype(np.int32)
            others = pa.StructArray.from_arrays([pa.array(keys[~known]), pa.array(times[~known])], ["pair", "times"])
            kept = [c for c in batch.schema.names if c not in ("pairs", "times")]
            columns = [*(batch[c] for c in kept), pa.array(n_best), pa.array(count_sum), pa.ListArray.from_arrays(offsets, others)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_best", "count_sum", "others"])

    return run
