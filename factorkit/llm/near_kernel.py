"""Task-side parts of the near-duplicate join: word shingles, MinHash labels, and exact verification."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Bytes of text and documents hashed at once, which bounds a task's working memory.
CHUNK_BYTES = 1_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and 64-bit hashes of the words of a UTF-8 text."""
    codes = np.frombuffer(text, np.uint8)
    space = _SPACE[codes]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]]) if len(codes) else np.zeros(0, np.int64)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.r_[starts, len(codes)])) if starts[0] == 0 else None
    if place is None:
        found, hashes = word_hashes(text[starts[0] :])
        return found + starts[0], hashes
    powers = np.cumprod(np.full(place.max() + 1, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    values = (codes.astype(np.uint64) + np.uint64(1)) * powers[place]
    values[space] = 0
    return starts, _mixed(np.add.reduceat(values, starts))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct 32-bit hashes of each text's runs of ``words`` words.

    A text of fewer words has one shingle, all of it; a text without words has none.
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts, hashes = word_hashes(b" ".join(texts) + b" ")
    edges = np.r_[0, np.searchsorted(starts, ends)]
    factors = _mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs += hashes[i : i + len(runs)] * factors[i]
    runs = (_mixed(runs) >> np.uint64(32)).astype(np.uint32)
    sets = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(runs[a : b - words + 1]))
        else:
            whole = (hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64)
            sets.append((_mixed(np.array([whole] if b > a else [], np.uint64)) >> np.uint64(32)).astype(np.uint32))
    return sets


def labels(shingles: np.ndarray, trees: int, depth: int) -> list[int]:
    """For each tree of the forest, the text's node at ``depth``: that many minimum hashes, as one number."""
    seeds = _mixed(np.arange(1, trees * depth + 1, dtype=np.uint64) << np.uint64(20))
    masks, factors = (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)
    least = np.full(trees * depth, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 16384):
        mixed = (shingles[at : at + 16384, None] ^ masks) * factors
        mixed ^= mixed >> np.uint32(15)
        least = np.minimum(least, (mixed * np.uint32(0x2C1B3C6D)).min(axis=0))
    nodes = np.zeros(trees, np.uint64)
    for level in least.reshape(trees, depth).T:
        nodes = _mixed(nodes * np.uint64(31) + level + np.uint64(1))
    return nodes.astype(np.int64).tolist()


def sign_batches(words: int, trees: int, depth: int):
    """Adds a digest of the text, its shingles and its labels; texts without words have no labels."""

    def run(batches):
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch["text"]]
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (size == 0 or size + len(texts[end]) <= CHUNK_BYTES):
                    size += len(texts[end]) + 1
                    end += 1
                part = texts[start:end]
                sets = shingle_sets(part, words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"][start:end],
                        batch["doc_id"][start:end],
                        pa.array([blake2b(t, digest_size=16).digest() for t in part], pa.binary()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                        pa.array([labels(s, trees, depth) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    ],
                    ["row", "doc_id", "copy_key", "shingles", "labels"],
                )
                start = end

    return run


def bit_test(held):
    """Arrow function: whether each bit number is set in the broadcast words of 64 bits."""

    def run(bits: pa.Array) -> pa.Array:
        words, bits = held.value, bits.to_numpy()
        return pa.array((words[bits >> 6] >> (bits & 63) & 1).astype(bool))

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    which = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single set are shared by nobody.
    order = np.argsort(column[times[column] > 1], kind="stable")
    rows, columns = which[times[column] > 1][order], column[times[column] > 1][order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    columns = np.cumsum(np.r_[0, np.diff(columns) > 0]) if len(columns) else columns
    width = 8192
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [first, first + width])
        held = np.zeros((len(sets), min(width, int(columns[b - 1]) - first + 1)), np.float32)
        held[rows[a:b], columns[a:b] - first] = 1
        counts += held @ held.T
    return counts


def verify(tree: int, low: int, high: int, cell: np.ndarray, row: np.ndarray, nodes: np.ndarray, sets: list, least: float):
    """Links between the texts of two cells of one node (or inside one cell, if both are the same).

    Two texts that meet in several trees are linked in the first of them only.
    Returns the texts with links, how many each has, and the smallest text that
    it is connected to here.
    """
    sizes = np.array([len(s) for s in sets], np.float32)
    shared = shared_counts(sets)
    linked = shared >= np.float32(least) * (sizes[:, None] + sizes - shared) - 1e-4
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= cell[:, None] != cell
    for earlier in range(tree):
        linked &= nodes[:, earlier][:, None] != nodes[:, earlier]
    links = linked.sum(axis=1)
    root = row.copy()
    while True:
        near = np.where(linked, root, np.iinfo(np.int64).max).min(axis=1)
        new = np.minimum(root, near)
        if (new == root).all():
            break
        root = new
    at = links > 0
    return row[at], links[at], root[at]


def verify_batches(least: float):
    """Arrow function over rows sorted by (tree, node, low, high): verifies each run of equal keys."""
    keys = ("tree", "node", "low", "high")

    def run(batches):
        held: list[pa.RecordBatch] = []
        key = None
        for batch in batches:
            columns = [batch[k].to_numpy() for k in keys]
            change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1 if len(batch) else []
            for a, b in zip([0, *change], [*change, len(batch)], strict=True):
                new = tuple(c[a] for c in columns) if len(batch) else key
                if new != key and held:
                    yield from done(key, held)
                    held = []
                key = new
                held.append(batch.slice(a, b - a))
        if held:
            yield from done(key, held)

    def done(key, held):
        table = pa.Table.from_batches(held)
        if len(table) > 1:
            sets = [np.frombuffer(s, np.uint32) for s in table["shingles"].to_pylist()]
            nodes = np.array(table["labels"].to_pylist(), np.int64)
            cell, row = table["cell"].to_numpy(), table["row"].to_numpy()
            found = verify(int(key[0]), key[2], key[3], cell, row, nodes, sets, least)
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["row", "links", "root"])

    return run
