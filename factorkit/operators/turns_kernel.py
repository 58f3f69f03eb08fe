"""Task-side parts of the alternating fit: histories packed by block, and one pass of a block over them.

A block holds the histories of neighbouring users (or items), sorted once.  Every
pass it is met by the vectors that it reads, each sent to it once however many of
its ratings need it.
"""

from __future__ import annotations

import numpy as np

from factorkit.operators.fold_kernel import FINAL, PARTIAL, _emit, segment_maps

#: Packed arrays are cut into rows of so many bytes (a multiple of eight).
SLICE = 4_000_000
#: Longer histories are composed from maps of their steps; one step at a time would leave most of the task idle.
LONG = 4096
#: Ratings of a long history whose vectors are laid out at a time.
STRETCH = 65_536
#: Histories that advance together.
ABREAST = 4096
_KINDS = {"ids": np.int64, "counts": np.int64, "begun": np.int8, "others": np.int64, "at": np.int32, "rating": np.float64}


def pack_batches(batches, block):
    """One range partition, sorted by (id, kind, visit order), as rows ``(block, name, part, data)``.

    ``others`` lists the counterparts once, ``at`` is each rating's place in that
    list, and ``begun`` tells whether the first history starts in this block.
    """
    import pyarrow as pa

    read = [
        (b.column("id").to_numpy(), b.column("kind").to_numpy(), b.column("other").fill_null(0).to_numpy(), b.column("rating").fill_null(0.0).to_numpy())
        for b in batches if b.num_rows
    ]
    if not read:
        return
    own, kind, other, rating = map(np.concatenate, zip(*read))
    del read
    ids, seg = np.unique(own, return_inverse=True)
    rated = kind == 1
    others, at = np.unique(other[rated], return_inverse=True)
    packed = {
        "ids": ids, "counts": np.bincount(seg[rated], minlength=len(ids)), "begun": np.array([kind[0] == 0]),
        "others": others, "at": at, "rating": rating[rated],
    }
    for name, values in packed.items():
        data = values.astype(_KINDS[name]).tobytes()
        for part, start in enumerate(range(0, len(data), SLICE)):
            row = [[block], [name], [part], [data[start : start + SLICE]]]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, (pa.int32(), pa.string(), pa.int32(), pa.binary()))], ["block", "name", "part", "data"])


def read_by(batches):
    """The vectors that each block reads: ``(own, key, block)``, from its rows named ``ids`` and ``others``."""
    import pyarrow as pa

    for batch in batches:
        for row in batch.to_pylist():
            keys = np.frombuffer(row["data"], np.int64)
            columns = [np.full(len(keys), row["name"] == "ids"), keys, np.full(len(keys), row["block"], np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["own", "key", "block"])


def _unpacked(table):
    held = {name: [] for name in _KINDS}
    for row in table.select(["name", "part", "data"]).sort_by("part").to_pylist():
        held[row["name"]].append(row["data"])
    return {name: np.frombuffer(b"".join(parts), _KINDS[name]) for name, parts in held.items()}


def _sent(table, own, keys, rank):
    """The vectors of ``keys``, in their order, from those sent to the block."""
    import pyarrow.compute as pc

    table = table.filter(pc.equal(table["own"], own))
    order = np.argsort(table["key"].to_numpy())
    if not np.array_equal(table["key"].to_numpy()[order], keys):
        raise ValueError("a block did not get exactly one vector for each user and item in it")
    V = np.concatenate([c.flatten().to_numpy() for c in table["v"].chunks] or [np.empty(0)])
    return V.reshape(len(keys), rank)[order]


def one_pass(X, begins, counts, at, rating, V, decay, lr):
    """Visit every history once, one step at a time; returns the new vectors.

    Histories of like length go side by side, ``ABREAST`` at a time, so that their
    vectors stay in the processor's cache from step to step.
    """
    order = np.argsort(-counts, kind="stable")
    out = np.empty_like(X)
    for start in range(0, len(order), ABREAST):
        some = order[start : start + ABREAST]
        x, first = X[some], begins[some]
        active = np.searchsorted(-counts[some], -np.arange(counts[some[0]]), side="left")
        for t, m in enumerate(active.tolist()):
            row = first[:m] + t
            v = V.take(at.take(row), axis=0)
            e = rating.take(row) - np.einsum("mk,mk->m", x[:m], v)
            x[:m] *= decay
            v *= (lr * e)[:, None]
            x[:m] += v
        out[some] = x
    return out


def _map_of(begin, end, at, rating, V, decay, lr):
    """The map that the steps of one history make together."""
    A, b = np.eye(V.shape[1]), np.zeros(V.shape[1])
    for start in range(begin, end, STRETCH):
        rows = slice(start, min(end, start + STRETCH))
        steps = np.zeros(rows.stop - start, np.int64)
        (M,), (c,) = segment_maps(steps, V[at[rows]], rating[rows], 1, decay, lr)
        A, b = M @ A, M @ b + c
    return A, b


def fold_block(packed, sent, side, rank, decay, lr):
    """One pass over a block, in the form of :func:`factorkit.operators.fold_kernel.fold_partition`.

    The last history may go on in the next block, and the first may have started in
    the one before; these are emitted as pieces.
    """
    import pyarrow as pa

    held = _unpacked(packed)
    block = packed["block"][0].as_py()
    ids, counts, at, rating = (held[x] for x in ("ids", "counts", "at", "rating"))
    X, V = _sent(sent, True, ids, rank), _sent(sent, False, held["others"], rank)
    ends = np.cumsum(counts)
    begins = ends - counts
    started = np.ones(len(ids), bool)
    started[0] = held["begun"][0]
    cut = ~started
    cut[-1] = True
    short = ~cut & (counts <= LONG)
    fitted = X.copy()
    fitted[short] = one_pass(X[short], begins[short], counts[short], at, rating, V, decay, lr)
    sides = np.full(len(ids), side)
    out = []
    for i in np.flatnonzero(~short):
        A, b = _map_of(begins[i], ends[i], at, rating, V, decay, lr)
        fitted[i] = A @ X[i] + b
        if cut[i]:
            one = slice(i, i + 1)
            out.append(_emit(sides[one], ids[one], block, PARTIAL, rank, rank, x0=X[one], x0_valid=started[one], A=A[None], b=b[None]))
    out.append(_emit(sides[~cut], ids[~cut], block, FINAL, rank, rank, passes=1, factors=fitted[~cut]))
    return pa.Table.from_batches(out)
