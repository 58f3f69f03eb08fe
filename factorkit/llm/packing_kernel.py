"""Task-side parts of packing: token ids, and balancing by largest differencing."""

from __future__ import annotations

import base64
import re
import sys
import zlib
from heapq import heapify, heappop, heapreplace
from itertools import count
from types import ModuleType

import numpy as np
import pyarrow as pa

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space so long that the library's search for the end of a run may give up.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


class TextEncoder:
    """Encodes texts by a byte-level BPE vocabulary given as a rank file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.library = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers; the end-of-text string gives its special id."""
        out, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
            # The split leaves the last character of a run to the text that follows.
            alone = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
            end = run.end() if alone else run.end() - 1
            out += [self.ids(text[at : run.start()]), np.array(self.library._encode_single_piece(text[run.start() : end]), "<u4").tobytes()]
            at = end
        return b"".join([*out, self.ids(text[at:])])

    def ids(self, text: str) -> bytes:
        return self.library.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def encoder(path: str) -> TextEncoder:
    """The worker's encoder, which its tasks share."""
    home = sys.modules.setdefault("_factorkit_worker_state", ModuleType("_factorkit_worker_state"))
    if getattr(home, "bpe_path", None) != path:
        home.bpe, home.bpe_path = TextEncoder(path), path
    return home.bpe


def cuts(n: int, window: int, short: int) -> list[int]:
    """Piece lengths of a document of ``n`` ids: whole windows, then equal pieces of at most ``short``."""
    rest = n % window
    parts = -(-rest // short)
    return [window] * (n // window) + [rest // parts + (i < rest % parts) for i in range(parts)]


def piece_batches(path: str, window: int, short: int, end_id: int, keep_ids: bool):
    """Cuts each document of Arrow batches (doc_id, text) into pieces."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode = encoder(path).encode
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids")}
            for doc, text in zip(batch["doc_id"].to_pylist(), (t.as_py() for t in batch["text"]), strict=True):
                ids = encode(text or "") + end
                start = 0
                for length in cuts(len(ids) // 4, window, short):
                    piece = ids[4 * start : 4 * (start + length)]
                    out["doc_id"].append(doc)
                    out["start"].append(start)
                    out["length"].append(length)
                    out["ids_crc32"].append(zlib.crc32(piece))
                    out["doc_tokens"].append(len(ids) // 4)
                    out["ids"].append(piece if keep_ids else None)
                    start += length
            kinds = dict.fromkeys(("doc_id", "start", "length", "ids_crc32", "doc_tokens"), pa.int64()) | {"ids": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(out[k], t) for k, t in kinds.items()], list(kinds))

    return run


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Partition items into ``windows`` sets of near-equal sums by Karmarkar-Karp differencing.

    Every item starts as a partition of its own with one filled part.  The two
    partitions with the widest gap between largest and smallest part are merged
    again and again, the large parts of one onto the small parts of the other.
    Parts are (sum, items) in falling order, and empty parts are not stored.
    """
    order = count()
    heap = [(-n, next(order), [(n, i)]) for i, n in enumerate(lengths)]
    if windows == 1 or not heap:
        return [list(range(len(lengths)))]
    heapify(heap)
    while len(heap) > 1:
        _, _, a = heappop(heap)
        b = heap[0][2]
        over = max(0, len(a) + len(b) - windows)
        parts = a[: len(a) - over] + b[: len(b) - over]
        if over:
            parts += [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[-over:], reversed(b[-over:]), strict=True)]
        parts.sort(key=lambda part: -part[0])
        gap = parts[0][0] - (parts[-1][0] if len(parts) == windows else 0)
        heapreplace(heap, (-gap, next(order), parts))
    found = []
    for _, items in heap[0][2]:
        flat, stack = [], [items]
        while stack:
            x = stack.pop()
            if isinstance(x, tuple):
                stack += x
            else:
                flat.append(x)
        found.append(flat)
    return found


def windows_of(lengths: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows that all fit ``capacity``: the fewest that differencing reaches from the lower bound up."""
    n = max(1, -(-sum(lengths) // capacity))
    while True:
        found = difference(lengths, n)
        if all(sum(lengths[i] for i in w) <= capacity for w in found):
            return found
        n += 1


def batch_packer(window: int):
    """Packs one batch of pieces: full ones alone, the others balanced over shared windows."""

    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_pylist()
        partial = [i for i, n in enumerate(lengths) if n < window]
        filled = [[i] for i, n in enumerate(lengths) if n >= window]
        if partial:
            filled += [[partial[i] for i in w] for w in windows_of([lengths[i] for i in partial], window) if w]
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        first = table["batch"][0].as_py() << 32
        for number, members in enumerate(filled):
            at = 0
            for i in members:
                sequence[i], offset[i] = first + number, at
                at += lengths[i]
        packed = table.drop_columns("batch")
        return packed.append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))

    return run
