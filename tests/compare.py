"""Helpers to compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "invoice_lines",
    "legacy_invoice_lines",
    "dashboard_customers",
    "holdout_scores",
    "model_importances",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_py"):
        return v.as_py()
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), places)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(u, w, places: int, rel: float) -> bool:
    if isinstance(u, tuple) and isinstance(w, tuple):
        return len(u) == len(w) and all(_close(a, b, places, rel) for a, b in zip(u, w))
    numeric = (int, float)
    if isinstance(u, numeric) and isinstance(w, numeric) and not isinstance(u, bool) and not isinstance(w, bool):
        if isinstance(u, float) or isinstance(w, float):
            return math.isclose(float(u), float(w), rel_tol=rel, abs_tol=10 ** (-places + 1))
    return u == w


def rows_equal(spark_rows, duck_rows, places: int = 6, rel: float = 1e-9):
    """Multiset comparison with float tolerance; returns (ok, message)."""
    if len(spark_rows) != len(duck_rows):
        return False, f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = sorted((tuple(_norm(v, places) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, places) for v in r) for r in duck_rows), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, w, places, rel) for u, w in zip(x, y)):
            return False, f"{x} != {y}"
    return True, "ok"


def compare_job(spark, job, sql: str, base_dir: str, places: int = 6):
    df = job(spark, base_dir)
    cols = df.columns
    spark_rows = [tuple(r[c] for c in cols) for r in df.collect()]
    con = duck(base_dir)
    rel = con.sql(sql)
    dcols = rel.columns
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], f"columns {dcols} != {cols}"
    duck_rows = rel.fetchall()
    return rows_equal(spark_rows, duck_rows, places)
