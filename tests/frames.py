"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["raw_listings", "result_pages", "detail_pages", "analysis_listings", "valuation_requests", "zone_rules"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row, cols):
    return tuple((0, "") if _norm(row[c]) is None else (1, _norm(row[c])) for c in cols)


def assert_same(spark_df, folder: str, sql: str, key=None, rel=1e-9, abs_tol=1e-6):
    """Rows equal up to order (by `key`, or all columns), numbers within tolerance."""
    got = [r.asDict() for r in spark_df.collect()]
    cols, want = duck_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    key = key or [c for c in cols]
    got.sort(key=lambda r: _key(r, key))
    want.sort(key=lambda r: _key(r, key))
    for g, w in zip(got, want):
        for c in cols:
            assert _close(g[c], w[c], rel, abs_tol), (c, g, w)
