"""Comparison helpers: Spark results against DuckDB statements or literal rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = ("raw_orders", "order_feed", "status_updates", "orders", "part", "nation")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]):
    """Equal column names and equal multisets of rows (floats to 1e-9)."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), f"columns {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"{len(a_rows)} rows != {len(e_rows)} expected"
    a_sorted = sorted(a_rows, key=_sort_key)
    e_sorted = sorted(e_rows, key=_sort_key)
    bad = [
        (x, y)
        for x, y in zip(a_sorted, e_sorted)
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y))
    ]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
