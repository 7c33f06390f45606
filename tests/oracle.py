"""Run reference SQL in DuckDB and compare results with Spark as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["tracking_log", "zones", "countries", "device_types", "api_responses"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_rows, duck_rows, spark_cols, duck_cols, name=""):
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], \
        f"{name}: columns differ {spark_cols} vs {duck_cols}"
    a, b = normalize(spark_rows), normalize(duck_rows)
    assert len(a) == len(b), f"{name}: {len(a)} Spark rows vs {len(b)} DuckDB rows"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{name}: {len(bad)} rows differ, e.g. {bad[:3]}"


def _close(x, y) -> bool:
    if len(x) != len(y):
        return False
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, float):
            if not math.isclose(p, q, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif isinstance(p, tuple) and isinstance(q, tuple):
            if not _close(p, q):
                return False
        elif p != q:
            return False
    return True
