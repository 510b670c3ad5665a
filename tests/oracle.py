"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("landing_bars", "kline_responses", "backfill_orders", "watchlist",
          "freshness_reports", "freshness_log")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [{c: _norm(r[c]) for c in cols} for r in df.collect()]


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (2, "")
    if isinstance(v, (int, float)):
        return (1, float(v))
    return (1, str(v))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return _norm(a) == _norm(b)


def assert_same_rows(df, data_dir: str, sql: str, key=None, tol: float = 1e-9,
                     ignore=()):
    """Spark rows of ``df`` equal the rows of ``sql``, as multisets."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    cols = [c for c in s_cols if c not in ignore]
    order = list(key) if key else cols

    def k(r):
        return tuple(_sort_key(_norm(r[c])) for c in order)

    s_rows.sort(key=k)
    d_rows.sort(key=k)
    bad = []
    for a, b in zip(s_rows, d_rows):
        for c in cols:
            if not _close(a[c], b[c], tol):
                bad.append((c, a, b))
                break
    assert not bad, f"{len(bad)} rows differ; first: {bad[:3]}"
