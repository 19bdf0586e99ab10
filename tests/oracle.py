"""Comparing a Spark result with reference SQL run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for fname in os.listdir(data_dir):
        if fname.endswith(".parquet"):
            name = fname[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, fname)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (bool, int, float)):
        return float(v)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Both sides hold the same multiset of rows, columns matched by name."""
    cols, expected = duck_rows(data_dir, sql)
    got_rows = spark_df.select(*cols).collect()
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), f"row differs:\n spark {g}\n duck  {e}"
    return len(got)
