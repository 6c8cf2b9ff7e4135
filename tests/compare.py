"""Result comparison helpers: Spark DataFrame against DuckDB over the same tables."""

from __future__ import annotations

import glob
import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=None):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return (round(v, digits) if digits is not None else v) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.replace(tzinfo=None) if v.tzinfo else v
    return v


def rows_of(records, columns) -> list[tuple]:
    """Rows as tuples, ordered by their values rounded to 6 places (compared unrounded)."""
    rows = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(rows, key=lambda t: repr(_norm(t, 6)))


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == list(columns), (names, list(columns))
    return rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(left: list[tuple], right: list[tuple]) -> None:
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    bad = [(x, y) for x, y in zip(left, right) if not close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
