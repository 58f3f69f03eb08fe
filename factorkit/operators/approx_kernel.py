"""Task-side parts of approximate top-k: nearest clusters, sending queries to clusters, and searching them."""

from __future__ import annotations

import numpy as np

from factorkit.operators.topk_kernel import BLOCK_CELLS, Candidates, _matrix, scores, top_k


def assign_batches(centres, rank):
    """Adds to candidates (``cid``, ``v``) their nearest cluster and the distance to its centre."""
    import pyarrow as pa

    lengths = (centres * centres).sum(axis=1)

    def run(batches):
        for batch in batches:
            X = _matrix(batch.column("v"), rank)
            nearest = np.zeros(len(X), dtype=np.int64)
            step = max(1, BLOCK_CELLS // len(centres))
            for at in range(0, len(X), step):
                nearest[at : at + step] = (lengths - 2 * scores(X[at : at + step], centres)).argmin(axis=1)
            apart = np.sqrt(((X - centres[nearest]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(apart)], ["cid", "v", "cluster", "apart"])

    return run


def visiting_order(Q, centres, radii):
    """Clusters for each query, the highest possible score first: q.centre + |q| radius."""
    reach = scores(Q, centres) + np.sqrt((Q * Q).sum(axis=1))[:, None] * radii
    return np.argsort(-reach, axis=1, kind="stable")


def send_batches(centres, radii, sizes, first, pieces, probes, k, salts, rank):
    """One row per query and piece of a cluster that it visits: (piece, salt, asks, id, v).

    A query visits its ``probes`` best clusters, and more until they hold ``k`` candidates.
    """
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            ids, Q = batch.column("qid").to_numpy(), _matrix(batch.column("v"), rank)
            step = max(1, BLOCK_CELLS // len(centres))
            for at in range(0, len(Q), step):
                order = visiting_order(Q[at : at + step], centres, radii)
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                row, place = np.nonzero((np.arange(len(centres)) < probes) | (before < k))
                cluster = order[row, place]
                times = pieces[cluster]
                row, piece = np.repeat(row, times), np.repeat(first[cluster], times)
                piece = piece + np.arange(len(piece)) - np.repeat(np.cumsum(times) - times, times)
                own, v = ids[at : at + step][row], np.ascontiguousarray(Q[at : at + step][row])
                offsets = pa.array(np.arange(len(row) + 1, dtype=np.int32) * rank)
                columns = [piece.astype(np.int32), (own % salts).astype(np.int32), np.ones(len(row), bool), own]
                vectors = pa.ListArray.from_arrays(offsets, pa.array(v.ravel()))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), vectors], ["piece", "salt", "asks", "id", "v"])

    return run


def search_batches(k, rank):
    """Finds each query's best candidates in one piece; rows come sorted by (piece, salt, asks), so candidates first.

    Only the candidates of one piece are held, and queries pass by in batches.
    """
    import pyarrow as pa

    def run(batches):
        key, held, candidates = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            piece, salt = (batch.column(c).to_numpy() for c in ("piece", "salt"))
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            ids, V = batch.column("id").to_numpy(), _matrix(batch.column("v"), rank)
            edges = np.flatnonzero((np.diff(piece) != 0) | (np.diff(salt) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(piece)]):
                if key != (piece[a], salt[a]):
                    key, held, candidates = (piece[a], salt[a]), [], None
                if not asks[a]:
                    held.append((ids[a:b], V[a:b]))
                elif held:
                    candidates = candidates or Candidates(*(np.concatenate(x) for x in zip(*held)))
                    found, values = top_k(V[a:b], candidates, k)
                    entries = pa.StructArray.from_arrays([pa.array(-values.ravel()), pa.array(found.ravel())], names=["loss", "cid"])
                    offsets = pa.array(np.arange(b - a + 1, dtype=np.int32) * found.shape[1])
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a:b]), pa.ListArray.from_arrays(offsets, entries)], ["qid", "found"])

    return run
