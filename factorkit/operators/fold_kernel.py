"""NumPy kernel of the ordered SGD fold, run inside Spark tasks.

One SGD step on an entity vector ``x`` with a rating ``r`` against a fixed
counterpart vector ``v`` is

    e = r - v.x
    x <- x + lr * (e * v - reg * x)

which is affine in ``x``:  ``x <- M x + c`` with ``M = (1 - lr*reg) I - lr v v^T``
and ``c = lr r v``.  A run of steps therefore composes into one map
``x <- A x + b``.  Composition is associative, so a long history can be cut
into ordered pieces that are reduced independently and combined afterwards,
and, because the counterpart is frozen, every pass over the history is the
same map: ``passes`` passes are ``passes`` applications of ``(A, b)``.

The kernel vectorises across entities: rows are cut into blocks of at most
``BLOCK`` steps, all blocks advance one step at a time together, and the block
maps are then combined level by level, ``BLOCK`` at a time, with batched matrix
products.  No Python loop runs per entity or per row.

This module imports only NumPy so that Spark's Python workers can run it
without the rest of the package.
"""

from __future__ import annotations

import numpy as np

BLOCK = 16


def _segment_positions(seg: np.ndarray):
    """Start index, length and within-segment position for sorted segment labels."""
    n = seg.shape[0]
    change = np.empty(n, dtype=bool)
    change[0] = True
    change[1:] = seg[1:] != seg[:-1]
    starts = np.flatnonzero(change)
    counts = np.diff(np.append(starts, n))
    pos = np.arange(n) - np.repeat(starts, counts)
    return starts, counts, pos


def _group(seg: np.ndarray, width: int):
    """Cut each run of equal labels into consecutive groups of at most ``width``.

    Returns the group of every element, its step inside the group, the
    number of groups, the label of every group and each group's length.
    """
    starts, counts, pos = _segment_positions(seg)
    per_seg = (counts + width - 1) // width
    offsets = np.concatenate(([0], np.cumsum(per_seg)[:-1]))
    group = np.repeat(offsets, counts) + pos // width
    step = pos % width
    n_groups = int(per_seg.sum())
    group_seg = np.repeat(seg[starts], per_seg)
    lengths = np.bincount(group, minlength=n_groups)
    return group, step, n_groups, group_seg, lengths


def rows_to_block_maps(seg, V, r, decay, lr, width=BLOCK):
    """Affine maps of consecutive runs of at most ``width`` rows within a segment.

    ``seg`` labels each row (sorted, equal labels adjacent), ``V`` holds the
    counterpart vectors and ``r`` the ratings, in visit order.  Each step is
    applied as a rank-one update, ``A <- decay*A - lr v (v^T A)``.
    """
    k = V.shape[1]
    group, step, n_groups, group_seg, lengths = _group(seg, width)
    order = np.argsort(-lengths, kind="stable")
    rank_of = np.empty(n_groups, dtype=np.int64)
    rank_of[order] = np.arange(n_groups)
    slot = rank_of[group]
    Vb = np.zeros((n_groups, width, k))
    rb = np.zeros((n_groups, width))
    Vb[slot, step] = V
    rb[slot, step] = r
    active = (lengths[order][:, None] > np.arange(width)[None, :]).sum(axis=0)
    A = np.broadcast_to(np.eye(k), (n_groups, k, k)).copy()
    b = np.zeros((n_groups, k))
    for t in range(width):
        m = int(active[t])
        if m == 0:
            break
        v = Vb[:m, t]
        vA = np.einsum("mk,mkl->ml", v, A[:m])
        A[:m] *= decay
        A[:m] -= lr * v[:, :, None] * vA[:, None, :]
        vb = np.einsum("mk,mk->m", v, b[:m])
        b[:m] = decay * b[:m] + (lr * (rb[:m, t] - vb))[:, None] * v
    return A[rank_of], b[rank_of], group_seg


def compose_runs(A, b, seg, width=BLOCK):
    """Compose consecutive maps with equal labels, ``width`` at a time, in order.

    The map at a later position is applied after the earlier ones.
    """
    k = A.shape[1]
    group, step, n_groups, group_seg, lengths = _group(seg, width)
    order = np.argsort(-lengths, kind="stable")
    rank_of = np.empty(n_groups, dtype=np.int64)
    rank_of[order] = np.arange(n_groups)
    slot = rank_of[group]
    Ab = np.zeros((n_groups, width, k, k))
    bb = np.zeros((n_groups, width, k))
    Ab[slot, step] = A
    bb[slot, step] = b
    active = (lengths[order][:, None] > np.arange(width)[None, :]).sum(axis=0)
    Ag = Ab[:, 0].copy()
    bg = bb[:, 0].copy()
    for t in range(1, width):
        m = int(active[t])
        if m == 0:
            break
        At = Ab[:m, t]
        bg[:m] = np.einsum("mkl,ml->mk", At, bg[:m]) + bb[:m, t]
        Ag[:m] = np.matmul(At, Ag[:m])
    return Ag[rank_of], bg[rank_of], group_seg


def segment_maps(seg, V, r, n_segments, decay, lr, width=BLOCK):
    """One composed map ``(A, b)`` per segment 0..n_segments-1 over its rows.

    Segments without rows get the identity map.
    """
    k = V.shape[1]
    A_out = np.broadcast_to(np.eye(k), (n_segments, k, k)).copy()
    b_out = np.zeros((n_segments, k))
    if seg.shape[0] == 0:
        return A_out, b_out
    A, b, lab = rows_to_block_maps(seg, V, r, decay, lr, width)
    while A.shape[0] > np.unique(lab).shape[0]:
        A, b, lab = compose_runs(A, b, lab, width)
    A_out[lab] = A
    b_out[lab] = b
    return A_out, b_out


def apply_passes(A, b, X, passes):
    """Run ``passes`` applications of ``x <- A x + b`` on every row of ``X``."""
    for _ in range(passes):
        X = np.einsum("skl,sl->sk", A, X) + b
    return X


def compose_ordered(A, b):
    """Compose a short ordered list of maps (first applied first) into one."""
    k = A.shape[1]
    At = np.eye(k)
    bt = np.zeros(k)
    for i in range(A.shape[0]):
        bt = A[i] @ bt + b[i]
        At = A[i] @ At
    return At, bt


def direct_fold(x, V, r, reg, lr, passes):
    """Plain sequential SGD over one history; the specification the kernel must match."""
    x = np.array(x, dtype=float)
    for _ in range(passes):
        for v, rating in zip(V, r):
            v = np.asarray(v, dtype=float)
            e = rating - float(np.dot(x, v))
            x = x + lr * (e * v - reg * x)
    return x


def _list_array(mat, valid=None):
    """Arrow ``list<double>`` column from the rows of a 2-D array (nulls where not ``valid``)."""
    import pyarrow as pa

    n, k = mat.shape
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * k)
    values = pa.array(np.ascontiguousarray(mat, dtype=np.float64).reshape(-1))
    mask = None if valid is None else pa.array(~np.asarray(valid, dtype=bool))
    return pa.ListArray.from_arrays(offsets, values, mask=mask)


def _emit(side, ids, part, state, rank, k, passes=-1, x0=None, x0_valid=None, A=None, b=None, factors=None):
    import pyarrow as pa

    n = ids.shape[0]
    empty = pa.nulls(n, pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(side.astype(np.int32)),
            pa.array(ids.astype(np.int64)),
            pa.array(np.full(n, part, dtype=np.int32)),
            pa.array(np.full(n, state, dtype=np.int8)),
            pa.array(np.full(n, rank, dtype=np.int32)),
            pa.array(np.full(n, passes, dtype=np.int32)),
            empty if x0 is None else _list_array(x0, x0_valid),
            empty if A is None else _list_array(A.reshape(n, k * k)),
            empty if b is None else _list_array(b),
            empty if factors is None else _list_array(factors),
        ],
        names=["side", "id", "part", "state", "rank", "passes", "x0", "a", "b", "factors"],
    )


FINAL, PARTIAL = 0, 1


def fold_partition(batches, part, ranks, passes, decay, lr, width=BLOCK):
    """Fold one range partition of entity events sorted by (side, id, kind, visit order).

    Every entity contributes one ``kind == 0`` row holding its starting vector,
    sorted before its ``kind == 1`` training rows (rating and counterpart
    vector ``v``).  An entity whose rows all lie in this partition is finished
    here and emitted as FINAL rows with its fitted vector.  An entity cut by a
    partition boundary (only the first and last of a partition can be) is
    emitted as a PARTIAL row holding the composed map of its rows here, plus
    its starting vector if that fell here; :func:`finish_partials` combines
    those pieces in partition order.

    ``ranks`` lists model sizes to fit from the same rows, each using the
    leading components of the vectors; ``passes`` lists pass counts, each
    emitted from the same composed map.
    """
    full = max(ranks)
    carry = None

    def ended(c_side, c_id, has_x0, X0, maps):
        out = []
        fin = np.flatnonzero(has_x0)
        par = np.flatnonzero(~has_x0)
        for r, (A, b) in zip(ranks, maps):
            if fin.size:
                for p in passes:
                    X = apply_passes(A[fin], b[fin], X0[fin, :r], p)
                    out.append(_emit(c_side[fin], c_id[fin], part, FINAL, r, r, passes=p, factors=X))
            if par.size:
                out.append(_emit(c_side[par], c_id[par], part, PARTIAL, r, r, A=A[par], b=b[par]))
        return out

    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        side = batch.column("side").to_numpy(zero_copy_only=False)
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        kind = batch.column("kind").to_numpy(zero_copy_only=False)
        r = batch.column("rating").fill_null(0.0).to_numpy(zero_copy_only=False)
        V = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(n, full)

        change = np.empty(n, dtype=bool)
        change[0] = True
        change[1:] = (side[1:] != side[:-1]) | (ids[1:] != ids[:-1])
        seg = np.cumsum(change) - 1
        starts = np.flatnonzero(change)
        S = starts.shape[0]
        seg_side, seg_id = side[starts], ids[starts]

        init = np.flatnonzero(kind == 0)
        has_x0 = np.zeros(S, dtype=bool)
        X0 = np.zeros((S, full))
        has_x0[seg[init]] = True
        X0[seg[init]] = V[init]

        train = kind != 0
        maps = [segment_maps(seg[train], V[train, :k], r[train], S, decay, lr, width) for k in ranks]

        if carry is not None:
            c_side, c_id, c_has, c_x0, c_maps = carry
            if c_side == seg_side[0] and c_id == seg_id[0]:
                for (A, b), (cA, cb) in zip(maps, c_maps):
                    b[0] = A[0] @ cb + b[0]
                    A[0] = A[0] @ cA
                if c_has:
                    has_x0[0] = True
                    X0[0] = c_x0
            else:
                yield from ended(
                    np.array([c_side]), np.array([c_id]), np.array([c_has]), c_x0[None, :],
                    [(cA[None], cb[None]) for cA, cb in c_maps],
                )
        if S > 1:
            yield from ended(seg_side[:-1], seg_id[:-1], has_x0[:-1], X0[:-1], [(A[:-1], b[:-1]) for A, b in maps])
        carry = (
            seg_side[-1], seg_id[-1], bool(has_x0[-1]), X0[-1].copy(),
            [(A[-1].copy(), b[-1].copy()) for A, b in maps],
        )

    if carry is not None:
        c_side, c_id, c_has, c_x0, c_maps = carry
        for k, (cA, cb) in zip(ranks, c_maps):
            yield _emit(
                np.array([c_side]), np.array([c_id]), part, PARTIAL, k, k,
                x0=c_x0[None, :k], x0_valid=np.array([c_has]), A=cA[None], b=cb[None],
            )


def _composed(pdf):
    """The map that an entity's pieces make together, in the order of their parts, and their one starting vector, if any."""
    pdf = pdf.sort_values("part", kind="stable")
    rank = int(pdf["rank"].iloc[0])
    A = np.stack([np.asarray(a, dtype=float).reshape(rank, rank) for a in pdf["a"]])
    b = np.stack([np.asarray(x, dtype=float) for x in pdf["b"]])
    starts = [x for x in pdf["x0"] if x is not None]
    return *compose_ordered(A, b), starts


def join_pieces(pdf):
    """Neighbouring pieces of one entity and rank as one piece of the same form, numbered by ``block``."""
    A, b, starts = _composed(pdf)
    first = pdf.iloc[:1]
    return first[["side", "id", "rank"]].assign(
        part=first["block"], x0=[starts[0] if starts else None], a=[A.ravel().tolist()], b=[b.tolist()]
    )


def finish_partials(pdf, passes):
    """Combine one entity's PARTIAL pieces of one rank, in partition order, and run the passes.

    ``pdf`` is a pandas frame with columns side, id, rank, part, x0, a, b;
    exactly one piece carries the starting vector (the first, since it sorts
    first).  Emits one row per pass count.
    """
    import pandas as pd

    At, bt, starts = _composed(pdf)
    if len(starts) != 1:
        raise ValueError(
            f"entity {pdf['id'].iloc[0]} has {len(starts)} starting vectors across partitions"
        )
    rank = len(bt)
    x0 = np.asarray(starts[0], dtype=float)[None]
    rows = []
    for p in passes:
        rows.append(apply_passes(At[None], bt[None], x0, p)[0].tolist())
    n = len(passes)
    return pd.DataFrame(
        {
            "side": [int(pdf["side"].iloc[0])] * n,
            "id": [int(pdf["id"].iloc[0])] * n,
            "rank": [rank] * n,
            "passes": list(passes),
            "factors": rows,
        }
    )
