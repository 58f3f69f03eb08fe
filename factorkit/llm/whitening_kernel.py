"""Task-side parts of whitening: packed vectors, and products of their covariance with a block of directions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Numbers held in one packed block.
BLOCK_CELLS = 1 << 20


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls and with rows of one length, as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def pack_batches(batches):
    """Vectors in blocks; whole numbers take the few bytes that their spread needs.  ``part`` has the sums and the count."""
    for batch in batches:
        X = matrix(batch["vector"])
        step = max(1, BLOCK_CELLS // max(1, X.shape[1]))
        packed: dict[str, list] = {"kind": [], "base": [], "rest": [], "part": []}
        for at in range(0, len(X), step):
            block = X[at : at + step]
            base, rest = np.zeros(X.shape[1]), block
            # Whole numbers below 2^53 have exact differences.
            if (block == np.rint(block)).all() and np.abs(block).max(initial=0) < 2.0**53:
                base = block.min(axis=0)
                rest = (block - base).astype(np.min_scalar_type(int((block - base).max(initial=0))))
            values = rest.dtype.str, base.tobytes(), rest.tobytes(), np.append(block.sum(axis=0), len(block)).tobytes()
            for column, value in zip(packed.values(), values, strict=True):
                column.append(value)
        yield pa.RecordBatch.from_pydict(packed, pa.schema([("kind", pa.string()), *((c, pa.binary()) for c in ("base", "rest", "part"))]))


def add_batches(batches):
    """One row with the sum of all binary columns ``part`` of doubles."""
    total = None
    for batch in batches:
        for part in batch["part"].to_pylist():
            part = np.frombuffer(part)
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})


def product_batches(n: int, sums: np.ndarray, Q: np.ndarray):
    """For packed blocks: the sum of ``X' (X Q)`` over centred vectors, followed by their squared lengths."""

    def run(batches):
        total, squares = np.zeros(Q.shape), 0.0
        for batch in batches:
            for kind, base, rest in zip(*(batch[c].to_pylist() for c in ("kind", "base", "rest")), strict=True):
                # n * base - sums is exact for whole numbers, so nothing is lost before centring.
                centre = (n * np.frombuffer(base) - sums) / n
                X = np.frombuffer(rest, kind).reshape(-1, len(sums)) + centre
                total += X.T @ (X @ Q)
                squares += np.einsum("ij,ij->", X, X)
        yield pa.RecordBatch.from_pydict({"part": [np.append(total.ravel(), squares).tobytes()]})

    return run


def project_batches(n: int, sums: np.ndarray, directions: np.ndarray):
    """Replaces ``vector`` by ``whitened``, the centred vector along each direction."""

    def run(batches):
        for batch in batches:
            Z = ((n * matrix(batch["vector"]) - sums) / n) @ directions
            offsets = pa.array(np.arange(len(Z) + 1, dtype=np.int32) * directions.shape[1])
            columns = [batch[c] for c in batch.schema.names if c != "vector"]
            names = [c for c in batch.schema.names if c != "vector"]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, pa.array(Z.ravel()))], [*names, "whitened"])

    return run
