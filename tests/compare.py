"""Comparing Spark results with DuckDB reference SQL as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "ratings", "rating_lines", "rating_updates", "user_vectors", "item_vectors",
    "score_requests", "lineitem", "orders",
)


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_key(r):
    return repr(r)


def spark_rows(df, places=6):
    cols = df.columns
    return cols, sorted((tuple(norm(r[c], places) for c in cols) for r in df.collect()), key=rows_key)


def duck_rows(sql, tables_dir, places=6):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    return cols, sorted((tuple(norm(v, places) for v in r) for r in rows), key=rows_key)


def assert_same(df, sql, tables_dir, places=6):
    s_cols, s_rows = spark_rows(df, places)
    d_cols, d_rows = duck_rows(sql, tables_dir, places)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
