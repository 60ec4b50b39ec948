"""Comparison of a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("messages", "backfill_messages", "feeds", "captured_pages", "api_responses", "archive_files", "instruments")


def duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if isinstance(v, dict):
        return ("row",) + tuple(norm(x) for x in v.values())
    if isinstance(v, tuple):
        return ("row",) + tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _key(row):
    def k(v):
        if v[0] == "n":
            return (v[0], float(f"{v[1]:.6g}"))
        if v[0] == "row":
            return ("row",) + tuple(k(x) for x in v[1:])
        return v
    return tuple(k(v) for v in row)


def _close(x, y):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if u[0] == "n" and v[0] == "n":
            if not math.isclose(u[1], v[1], rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif u[0] == "row" and v[0] == "row":
            if not _close(u[1:], v[1:]):
                return False
        elif u != v:
            return False
    return True


def same(spark_rows, duck_rows):
    """Equal multisets of rows; numbers equal within a relative 1e-7 (absolute 1e-9)."""
    a = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return False, f"first difference: spark {x} duckdb {y}"
    return True, ""
