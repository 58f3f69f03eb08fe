"""Column expressions over factor vectors stored as ``array<double>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def finite(c: Column) -> Column:
    """True when ``c`` is a non-null, non-NaN, non-infinite number."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def all_finite(vec: Column) -> Column:
    """True when every component of ``vec`` is finite (null for a null array)."""
    return F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF)))


def valid_vector(vec: Column, rank: int) -> Column:
    """A usable factor vector: non-null, exactly ``rank`` components, all finite."""
    return vec.isNotNull() & (F.size(vec) == rank) & F.coalesce(all_finite(vec), F.lit(False))


def vector_reason(vec: Column, rank: int) -> Column:
    """Why a stored vector is unusable: 'null', 'length', 'non_finite', or null when valid."""
    return (
        F.when(vec.isNull(), F.lit("null"))
        .when(F.size(vec) != rank, F.lit("length"))
        .when(~F.coalesce(all_finite(vec), F.lit(False)), F.lit("non_finite"))
    )


def dot(a, b, rank: int | None = None) -> Column:
    """Dot product of two vectors, summed in component order.

    With a known ``rank`` and column names it is one SQL expression of
    explicit products, which codegen compiles; otherwise a higher-order
    ``aggregate`` over ``zip_with``.
    """
    if rank is not None and isinstance(a, str) and isinstance(b, str):
        return F.expr(" + ".join(f"{a}[{j}] * {b}[{j}]" for j in range(rank)))
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, t: s + t)


def predict_or_zero(user_vec: str, item_vec: str, rank: int | None = None) -> Column:
    """The cold-start scoring rule: dot product, or 0.0 when either vector is missing.

    ``user_vec`` and ``item_vec`` name array columns.
    """
    return F.when(F.col(user_vec).isNull() | F.col(item_vec).isNull(), F.lit(0.0)).otherwise(
        dot(user_vec, item_vec, rank)
    )
