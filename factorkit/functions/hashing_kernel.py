"""Seeded vectors of many ids at once, for use inside Spark tasks.

The values are those of :func:`factorkit.functions.hashing.seeded_vector`.  Only
the first word of each md5 digest is needed, and every hashed text fits one
block, so NumPy works out a whole column of digests together.

Imports only NumPy and PyArrow so that Python workers can run it without the
rest of the package.
"""

from __future__ import annotations

import numpy as np

_ADDED = np.floor(np.abs(np.sin(np.arange(1, 65))) * 2.0**32).astype(np.uint32)
_TURNS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
#: Bytes of a hashed text, its closing mark included; the rest of the block holds its length.
ROOM = 56


def first_words(blocks):
    """The first 32 bits of the md5 digest of each padded 64-byte block, one block a row."""
    words = np.ascontiguousarray(blocks.view("<u4").T)
    a, b, c, d = (np.full(len(blocks), x, np.uint32) for x in _START)
    for i in range(64):
        if i < 16:
            f, g = d ^ (b & (c ^ d)), i
        elif i < 32:
            f, g = c ^ (d & (b ^ c)), (5 * i + 1) % 16
        elif i < 48:
            f, g = b ^ c ^ d, (3 * i + 5) % 16
        else:
            f, g = c ^ (b | ~d), 7 * i % 16
        f += a
        f += _ADDED[i]
        f += words[g]
        turn = _TURNS[i // 16][i % 4]
        a, d, c, b = d, c, b, b + ((f << np.uint32(turn)) | (f >> np.uint32(32 - turn)))
    return (a + np.uint32(_START[0])).byteswap()


def seeded_vectors(seed, tag, ids, rank):
    """One row for each of ``ids``, component j being the hash of seed, tag, id and j; a null id is left out of the text."""
    texts = [b"%d:%s:" % (seed, tag.encode()) + (b"" if i is None else b"%d:" % i) for i in ids]
    ends = np.array([len(t) for t in texts], dtype=np.int64)
    if len(texts) and ends.max() + len(str(rank)) >= ROOM:
        raise ValueError("seed and tag are too long")
    blocks = np.zeros((len(texts), 64), np.uint8)
    blocks[:, :ROOM] = np.array(texts, dtype=f"S{ROOM}").view(np.uint8).reshape(-1, ROOM)
    out = np.empty((len(texts), rank))
    for j in range(rank):
        last = np.frombuffer(b"%d\x80" % j, np.uint8)
        blocks[np.arange(len(texts))[:, None], ends[:, None] + np.arange(len(last))] = last
        blocks[:, ROOM:58] = (8 * (ends + len(last) - 1)).astype("<u2").view(np.uint8).reshape(-1, 2)
        out[:, j] = first_words(blocks) / 2.0**32
    return out


def attach_batches(seed, rank):
    """Add ``user_factors`` and ``item_factors`` to batches of ratings; an id is hashed once a batch."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            columns, names = list(batch.columns), list(batch.schema.names)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * rank)
            for side in ("user", "item"):
                ids = batch.column(f"{side}_id").dictionary_encode(null_encoding="encode")
                vectors = seeded_vectors(seed, side, ids.dictionary.to_pylist(), rank)[ids.indices.to_numpy()]
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(vectors.reshape(-1))))
                names.append(f"{side}_factors")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def start_batches(batches, seed, rank):
    """The seeded vectors of users (side 0) and items (side 1), as ``(side, id, factors)`` with the side's name."""
    import pyarrow as pa

    for batch in batches:
        for code, tag in enumerate(("user", "item")):
            ids = batch.column("id").filter(pa.array(batch.column("side").to_numpy() == code))
            offsets = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * rank)
            vectors = pa.ListArray.from_arrays(offsets, pa.array(seeded_vectors(seed, tag, ids.to_pylist(), rank).reshape(-1)))
            yield pa.RecordBatch.from_arrays([pa.array([tag] * len(ids), pa.string()), ids, vectors], ["side", "id", "factors"])


def seeded_batches(batches, seed, rank):
    """Add to fold rows the vector ``v`` of their counterpart, or their own on start rows; an id is hashed once a partition."""
    import pyarrow as pa

    places, vectors = ({}, {}), [np.empty((0, rank)), np.empty((0, rank))]
    for batch in batches:
        side, kind = batch.column("side").to_numpy(), batch.column("kind").to_numpy()
        keys = np.where(kind == 0, batch.column("id").to_numpy(), batch.column("other").fill_null(0).to_numpy())
        of = np.where(kind == 0, side, 1 - side)
        V = np.empty((len(keys), rank))
        for code, tag in enumerate(("user", "item")):
            at, rows = places[code], np.flatnonzero(of == code)
            ids, back = np.unique(keys[rows], return_inverse=True)
            known = len(at)
            found = np.array([at.setdefault(i, len(at)) for i in ids.tolist()], np.int64)
            if len(at) > known:
                if len(at) > len(vectors[code]):
                    vectors[code] = np.concatenate([vectors[code][:known], np.empty((len(at), rank))])
                vectors[code][known : len(at)] = seeded_vectors(seed, tag, ids[found >= known].tolist(), rank)
            V[rows] = vectors[code][found[back]]
        offsets = pa.array(np.arange(len(V) + 1, dtype=np.int32) * rank)
        columns = [batch.column(c) for c in ("side", "id", "kind", "rating")]
        yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, pa.array(V.reshape(-1)))], ["side", "id", "kind", "rating", "v"])
