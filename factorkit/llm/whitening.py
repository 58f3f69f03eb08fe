"""Whiten embeddings along their leading principal directions.

The directions are eigenvectors of the covariance, found by Chebyshev-filtered
subspace iteration.  Spark only ever multiplies the centred vectors with a
narrow block of directions, ``X' (X Q)``, so a task returns one small matrix and
no covariance is formed, whatever the dimension.  A polynomial of these products
damps the unwanted part of the spectrum; orthogonalisation and a Rayleigh-Ritz
step then improve the directions, until their residuals certify them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorkit.llm import whitening_kernel
from factorkit.llm.common import saved
from factorkit.operators._shipping import ship_by_value

ship_by_value(whitening_kernel)

Product = Callable[[np.ndarray], np.ndarray]
#: Directions searched for beyond the wanted ones; their values mark where the unwanted spectrum ends.
GUARDS = 16
#: A residual below this share of the largest eigenvalue certifies a direction.
TOLERANCE = 2e-14
MAX_ROUNDS = 200


@dataclass
class Whitening:
    """What was learned: ``n`` vectors with per-dimension ``sums``, directions, and their share of all variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def lowest_bound(product: Product, dimension: int, steps: int = 8) -> float:
    """About the smallest eigenvalue, rather below it than above, by a few Lanczos steps."""
    first = np.random.default_rng(1).standard_normal((dimension, 1))
    basis, images, length = first / np.linalg.norm(first), [], 0.0
    for _ in range(min(steps, dimension)):
        images.append(product(basis[:, -1:]))
        rest = images[-1]
        for _ in range(2):  # once more, against rounding
            rest = rest - basis @ (basis.T @ rest)
        length = float(np.linalg.norm(rest))
        if length <= 1e-12 * np.linalg.norm(images[-1]):
            break
        basis = np.hstack([basis, rest / length])
    inner = basis[:, : len(images)].T @ np.hstack(images)
    return max(0.0, float(np.linalg.eigvalsh((inner + inner.T) / 2)[0]) - length)


def filtered(product: Product, Q: np.ndarray, image: np.ndarray, values: np.ndarray, low: float, wanted: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, times ``Q``.

    It stays within 1 between ``low`` and the block's smallest value and grows fast
    above, so wanted directions outgrow the rest.  The degree is kept so small
    that the largest direction does not drown the least of the wanted ones.
    """
    centre, half = (values[-1] + low) / 2, (values[-1] - low) / 2
    if half <= 1e-12 * values[0]:
        return image
    largest, least = (t + math.sqrt(t * t - 1) for t in (max(1.0, (values[i] - centre) / half) for i in (0, wanted - 1)))
    degree = 12 if largest < 1.01 * least else min(12, max(1, int(math.log(1e8) / math.log(largest / least))))
    before, now = Q, (image - centre * Q) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (product(now) - centre * now) / half - before
    return now


def leading(product: Product, dimension: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues, falling, and their unit eigenvectors, certified by their residuals."""
    low = lowest_bound(product, dimension)
    Q = np.linalg.qr(np.random.default_rng(0).standard_normal((dimension, min(dimension, wanted + GUARDS))))[0]
    for _ in range(MAX_ROUNDS):
        image = product(Q)
        inner = Q.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        Q, image = Q @ turn, image @ turn
        residuals = np.linalg.norm(image - Q * values, axis=0)[:wanted]
        if residuals.max() <= TOLERANCE * values[0]:
            return values[:wanted], Q[:, :wanted]
        Q = np.linalg.qr(filtered(product, Q, image, values, low, wanted))[0]
    raise ArithmeticError(f"directions not certified: residuals {residuals / values[0]} of the largest variance")


def usable(vector: Column) -> Column:
    """Whether a vector is there and has finite numbers only."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))


def total(parts: DataFrame) -> np.ndarray | None:
    """The sum of a binary column ``part`` of doubles; groups of tasks are added up before the rest meets here."""
    groups = max(1, math.isqrt(parts.rdd.getNumPartitions()))
    rows = parts.select("part").repartition(groups).mapInArrow(whitening_kernel.add_batches, "part binary").collect()
    return sum(np.frombuffer(r.part) for r in rows) if rows else None


def fit(rows: DataFrame, wanted: int = 8) -> Whitening:
    """Learn from all usable ``vector`` values (arrays of doubles) of ``rows``.

    The dimension is the commonest length, the larger of equally common ones;
    other vectors are left out.  Directions without variance are not returned, so
    there may be fewer than ``wanted``, and none for an empty table.
    """
    vectors = rows.select("vector").where(usable(F.col("vector")))
    common = vectors.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = common.d if common else 0
    if not d:
        return Whitening(0, np.zeros(d), np.zeros((d, 0)), np.zeros(0), 0.0, 0.0)
    packed = vectors.where(F.size("vector") == d).mapInArrow(whitening_kernel.pack_batches, "kind string, base binary, rest binary, part binary")
    packed = saved(packed, "packed-vectors")
    *sums, n = total(packed)
    n, sums, squares = int(n), np.array(sums), 0.0

    def product(Q: np.ndarray) -> np.ndarray:
        nonlocal squares
        parts = packed.select("kind", "base", "rest").mapInArrow(whitening_kernel.product_batches(n, sums, Q), "part binary")
        *image, squares = total(parts)
        return np.reshape(image, Q.shape) / n

    variances, directions = leading(product, d, min(d, wanted))
    real = variances > 1e-12 * squares / n
    variances, directions = variances[real], directions[:, real]
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max(initial=0) if len(variances) else 0.0
    return Whitening(n, sums, directions, variances, squares / n, float(error))


def project(rows: DataFrame, model: Whitening) -> DataFrame:
    """Replace ``vector`` by ``whitened``, one number of variance 1 for each direction.

    Rows whose vector is null, holds a null or a number that is not finite, or has
    another length are left out.  Other columns stay, but for one named ``whitened``.
    """
    rows = rows.drop("whitened").where(usable(F.col("vector")) & (F.size("vector") == len(model.sums)))
    schema = rows.drop("vector").withColumn("whitened", F.array().cast("array<double>")).schema
    scaled = model.directions / np.sqrt(model.variances)
    return rows.mapInArrow(whitening_kernel.project_batches(max(1, model.n), model.sums, scaled), schema)
