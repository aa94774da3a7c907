"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = [
    "meter_readings", "meter_lines", "meter_files", "forecast_payloads", "stat_responses",
    "buses", "branches", "outage_tickets", "feeder_readings",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the landed tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    def one(x):
        if isinstance(x, tuple):
            return (False, "t", str(x))
        if isinstance(x, float):
            return (False, "n", round(x, 6))
        if isinstance(x, int) and not isinstance(x, bool):
            return (False, "n", x)
        return (x is None, str(type(x)), x if x is not None else 0)

    return tuple(one(x) for x in row)


def compare(df, base: str, sql: str, rel_tol: float = 1e-6) -> list[str]:
    """Differences between a DataFrame and the SQL result, as messages (empty when equal)."""
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    ocols, orows = duckdb_rows(base, sql)
    problems = []
    if [c.lower() for c in ocols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {cols} vs {ocols}")
        return problems
    want = [tuple(_norm(x) for x in r) for r in orows]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not _row_close(g, w, rel_tol):
            problems.append(f"row differs: {g} vs {w}")
            if len(problems) > 5:
                break
    return problems


def _row_close(a, b, tol) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if not math.isclose(x, y, rel_tol=tol, abs_tol=1e-9):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _row_close(x, y, tol):
                return False
        elif x != y:
            return False
    return True
