"""Comparison of a Spark result with SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("card_history", "txn_messages", "landed_events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        v = v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def rows_equal(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        x, y = _norm(x), _norm(y)
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if math.isnan(x) and math.isnan(y):
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, con, sql: str, ordered: bool = False, rel=1e-9, abs_=1e-9):
    """Assert a Spark frame equals the SQL result as a multiset of rows (columns in order)."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert rows_equal(g, w, rel, abs_), (g, w)
