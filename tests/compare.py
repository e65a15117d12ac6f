"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("daily_reports", "fetches", "feed_lines", "snapshot_measures")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        if v == 0:
            return 0.0
        mag = 10 ** (digits - 1 - int(math.floor(math.log10(abs(v)))))
        return round(v * mag) / mag
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def normalize(rows, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def rows_match(spark_rows, duck_rows, digits=9) -> tuple[bool, str]:
    a = normalize([tuple(r) for r in spark_rows], digits)
    b = normalize(duck_rows, digits)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: {x} != {y}"
    return True, "ok"
