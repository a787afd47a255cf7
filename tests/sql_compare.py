"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and isinstance(v, float):
        return float(v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, tuple):
        return (1, tuple(_sort_key(x) for x in v))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, (int, float)):
        return (3, round(float(v), 6) if not math.isnan(v) else float("inf"))
    if isinstance(v, (dt.date, dt.datetime)):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def compare(df: DataFrame, folder: str, sql: str, tol: float = 1e-9) -> str | None:
    """None when the rows agree as multisets (floats within ``tol``), else a message."""
    cols, expected = duckdb_rows(folder, sql)
    got = df.collect()
    if list(df.columns) != list(cols):
        return f"columns differ: spark {df.columns} vs sql {cols}"
    g = sorted((_norm(tuple(r)) for r in got), key=_sort_key)
    e = sorted((_norm(tuple(r)) for r in expected), key=_sort_key)
    if len(g) != len(e):
        return f"row counts differ: spark {len(g)} vs sql {len(e)}"
    for a, b in zip(g, e):
        if not _close(a, b, tol):
            return f"first differing row:\n spark {a}\n sql   {b}"
    return None
