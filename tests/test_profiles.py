"""Profiles against a brute-force pandas profile, approximate statistics
against their exact values and error bounds, and the jobs over parsed
files against a brute-force parse."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from compare import duck, rows_match
from csv_brute import day, files, number
from epiframe.operators.profile import profile_columns
from epiframe.plans import profiles
from epiframe.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]
LABELS = {"VARCHAR": "object", "DATE": "datetime64[ns]", "DOUBLE": "float64", "BIGINT": "int64", "INTEGER": "int64",
          "BOOLEAN": "bool"}


def _frame(data_dir, sql):
    con = duck(data_dir)
    rel = con.execute(sql)
    types = [str(d[1]) for d in rel.description]
    return rel.df(), types


def brute_profile(pdf, types):
    out = []
    for name, t in zip(pdf.columns, types):
        label = LABELS[t]
        s = pdf[name]
        out.append(("dtype", name, label, None))
        out.append(("nulos", name, None, float(s.isna().sum())))
        out.append(("valores_unicos", name, None, float(s.dropna().nunique())))
        if label in ("float64", "int64", "bool"):
            v = s.dropna().astype(float)
            if len(v):
                out += [("min", name, None, float(v.min())), ("max", name, None, float(v.max())),
                        ("mean", name, None, float(np.rint(v.mean() * 100) / 100))]
            else:
                out += [("min", name, None, None), ("max", name, None, None), ("mean", name, None, None)]
    return out


def _shape(rows):
    return [(r[0], r[1], r[2] if r[0] == "dtype" else None, r[3]) for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_of_landed_feed_matches_pandas(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf, types = _frame(data_dir, "SELECT * FROM daily_reports")
    got = _shape(profiles.run_profile_columns_raw(spark, data_dir).collect())
    ok, msg = rows_match(got, brute_profile(pdf, types))
    assert ok, msg


def test_profile_of_snapshot_matches_pandas(spark, sf0001):
    pdf, types = _frame(sf0001, "SELECT * FROM snapshot_measures")
    got = _shape(profile_columns(read_table(spark, sf0001, "snapshot_measures")).collect())
    ok, msg = rows_match(got, brute_profile(pdf, types))
    assert ok, msg


@pytest.mark.parametrize("folder", FOLDERS)
def test_exploratory_profile_of_feed(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf, types = _frame(data_dir, "SELECT * FROM daily_reports")
    days = [day(x) for x in pdf["date"].where(pdf["date"].notna(), None)]
    days = [d for d in days if d is not None]
    cases = pdf["new_cases"].dropna()
    want = [("dtype", c, "datetime64[ns]" if c == "date" else LABELS[t], None, None) for c, t in zip(pdf.columns, types)]
    want += [
        ("min(new_cases)", "new_cases", None, float(cases.min()), None),
        ("max(new_cases)", "new_cases", None, float(cases.max()), None),
        ("%nulos", "new_cases", None, float(np.rint(pdf["new_cases"].isna().mean() * 10000) / 100), None),
        ("%nulos", "people_vaccinated", None, float(np.rint(pdf["people_vaccinated"].isna().mean() * 10000) / 100),
         None),
        ("min(date)", "date", None, None, min(days)),
        ("max(date)", "date", None, None, max(days)),
    ]
    got = [(r[0], r[1], r[2] if r[0] == "dtype" else None, r[3], r[4])
           for r in profiles.run_profile_eda_panel(spark, data_dir).collect()]
    ok, msg = rows_match(got, want)
    assert ok, msg


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf, _ = _frame(data_dir, "SELECT * FROM daily_reports")
    got = {r.columna: r.approx_distinct for r in profiles.run_approx_profile_distinct(spark, data_dir).collect()}
    assert set(got) == set(pdf.columns)
    for c in pdf.columns:
        exact = pdf[c].dropna().nunique()
        assert abs(got[c] - exact) <= 0.05 * exact, (c, got[c], exact)


def _file_rows(data_dir):
    """Typed panel rows of the panel files, parsed by the csv module."""
    out = []
    for fid, recs in files(data_dir, "/exports/panel-").items():
        head = recs[0]
        if "country" in head and "location" in head:
            continue
        ent = head.index("country") if "country" in head else head.index("location")
        pos = {c: head.index(c) if c in head else None for c in ("date", "new_cases", "people_vaccinated",
                                                                   "population")}

        def get(rec, i):
            return rec[i] if i is not None and i < len(rec) else None

        for n, rec in enumerate(recs[1:], start=1):
            out.append((fid, n, get(rec, ent), day(get(rec, pos["date"])), number(get(rec, pos["new_cases"])),
                        number(get(rec, pos["people_vaccinated"])), number(get(rec, pos["population"]))))
    return out
