"""Seeded, engine-independent uniform hash.

``u01(parts...)`` joins its parts with ``':'`` (integers written in decimal),
takes the md5 of that text, reads the first 8 hex digits as an unsigned
integer and divides by 2^32.  The value is a pure function of its parts, so
splits and initial factor vectors do not depend on row order, partitioning or
retries, and any SQL engine with ``md5`` can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _part_sql(p) -> str:
    if isinstance(p, Column):
        raise TypeError("pass column names or SQL fragments as str, literals as int")
    if isinstance(p, int):
        return f"'{p}'"
    return f"CAST({p} AS STRING)"


def u01_sql(*parts) -> str:
    """SQL text of :func:`u01`; ints are literals, strings are SQL fragments."""
    joined = ", ".join(_part_sql(p) for p in parts)
    return f"(CAST(conv(substr(md5(concat_ws(':', {joined})), 1, 8), 16, 10) AS DOUBLE) / 4294967296D)"


def u01(*parts) -> Column:
    """Uniform value in [0, 1) from the md5 of ``parts`` joined by ':'.

    Integers are literal parts; strings name columns or are SQL fragments
    (quote a literal text part, as in ``"'split'"``).
    """
    return F.expr(u01_sql(*parts))


def seeded_vector(seed: int, tag: str, id_sql: str, rank: int) -> Column:
    """Array of ``rank`` values, component j being ``u01(seed, tag, id, j)``.

    ``tag`` and ``id_sql`` are SQL fragments (e.g. ``"'user'"`` and
    ``"user_id"``).  The array is one SQL expression of ``rank`` explicit
    terms, so whole-stage codegen covers it and building it costs one call.
    """
    if rank < 1:
        raise ValueError("rank must be at least 1")
    return F.expr("array(" + ", ".join(u01_sql(seed, tag, id_sql, j) for j in range(rank)) + ")")


U01_DUCKDB = (
    "CAST(CAST('0x' || substr(md5(concat_ws(':', {parts})), 1, 8) AS BIGINT) AS DOUBLE)"
    " / 4294967296.0"
)


def u01_duckdb(*parts: str) -> str:
    """The same hash as a DuckDB SQL expression over the given SQL fragments."""
    return U01_DUCKDB.format(parts=", ".join(parts))
