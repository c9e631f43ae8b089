"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
from decimal import Decimal

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, float(f"{v:.6g}"))
        if isinstance(v, (int, bool)):
            return (1, float(v))
        return (2, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df, json_cols=()):
    names = df.columns
    rows = []
    for r in df.collect():
        vals = []
        for name, v in zip(names, r):
            vals.append(_json(v) if name in json_cols else norm(v))
        rows.append(tuple(vals))
    return names, rows


def duck_rows(con, sql, json_cols=()):
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    rows = []
    for r in rel.fetchall():
        rows.append(tuple(_json(v) if n in json_cols else norm(v) for n, v in zip(names, r)))
    return names, rows


def _json(v):
    if v is None:
        return None
    obj = json.loads(v)
    if isinstance(obj, dict):
        return tuple(sorted((k, norm(x) if not isinstance(x, dict) else _json(json.dumps(x))) for k, x in obj.items()))
    return norm(obj)


def assert_same_rows(df, con, sql, tol=1e-9, json_cols=(), ignore_cols=()):
    s_names, s_rows = spark_rows(df, json_cols)
    d_names, d_rows = duck_rows(con, sql, json_cols)
    assert s_names == d_names, (s_names, d_names)
    keep = [i for i, n in enumerate(s_names) if n not in ignore_cols]
    s_rows = sorted((tuple(r[i] for i in keep) for r in s_rows), key=_sort_key)
    d_rows = sorted((tuple(r[i] for i in keep) for r in d_rows), key=_sort_key)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert _close(a, b, tol), (a, b)
    return len(s_rows)
