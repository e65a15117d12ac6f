"""Brute-force readers of the landed CSV text with Python's csv module,
used to check the distributed parsers file by file."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re

import duckdb

MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"}
_NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INF = re.compile(r"[+-]?(inf|infinity)", re.I)


def number(s):
    if s is None:
        return None
    if _NUM.fullmatch(s):
        return float(s)
    if _INF.fullmatch(s):
        return -math.inf if s.startswith("-") else math.inf
    return None


def day(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def files(data_dir: str, url_part: str | None = None, ok_only: bool = False) -> dict[int, list[list[str]]]:
    """fetch_id -> list of records (header first) for the selected files."""
    con = duckdb.connect()
    where = []
    if url_part:
        where.append(f"f.url LIKE '%{url_part}%'")
    if ok_only:
        where.append("f.http_status = 200")
    cond = (" WHERE " + " AND ".join(where)) if where else ""
    q = (
        f"SELECT l.fetch_id, l.line_no, l.line FROM '{data_dir}/feed_lines.parquet' l "
        f"JOIN '{data_dir}/fetches.parquet' f USING (fetch_id){cond} ORDER BY 1, 2"
    )
    texts: dict[int, list[str]] = {}
    for fid, _, line in con.execute(q).fetchall():
        if line.endswith("\r"):
            line = line[:-1]
        texts.setdefault(fid, []).append(line)
    return {fid: list(csv.reader(io.StringIO("\n".join(ls)), strict=False)) for fid, ls in texts.items()}


INT = re.compile(r"[+-]?[0-9]+")
FLOAT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(inf|infinity)", re.I)
BOOLS = {"True", "False", "TRUE", "FALSE", "true", "false"}
TYPE_MISSING = MISSING | {"#N/A", "<NA>"}


def unique_header(names):
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(n if k == 0 else f"{n}.{k}")
        seen[n] = k + 1
    return out


def column_types(recs):
    """[(position, name, dtype)] of one file, header first in ``recs``."""
    head, body = recs[0], recs[1:]
    out = []
    for i, name in enumerate(unique_header(head)):
        vals = [r[i] if i < len(r) else None for r in body]
        present = [v for v in vals if v is not None and v not in TYPE_MISSING]
        if len(present) == len(vals) and all(INT.fullmatch(v) for v in vals):
            t = "int64"
        elif all(FLOAT.fullmatch(v) for v in present):
            t = "float64"
        elif len(present) == len(vals) and all(v in BOOLS for v in vals):
            t = "bool"
        else:
            t = "object"
        out.append((i + 1, name, t))
    return out
