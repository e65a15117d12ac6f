"""Column functions on made-up edge values, and the HTTP feed source on
local file URLs."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from epiframe.functions.columns import coerce_date, parse_number, ratio_ieee, round_half_even
from epiframe.sources.http_feed import fetch_panel_rows


def test_coerce_date_accepts_only_real_iso_days(spark):
    texts = ["2021-03-01", "2021-02-30", " 2021-03-01", "2021-3-01", "2021-03-01x", "", None, "2020-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_date("t")).collect()]
    assert got == [dt.date(2021, 3, 1), None, None, None, None, None, None, dt.date(2020, 2, 29)]


def test_parse_number_tokens(spark):
    texts = ["1", "-2.5", "1e3", "inf", "-Infinity", "NA", "n/a", "", "abc", None, "+.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got[:5] == [1.0, -2.5, 1000.0, math.inf, -math.inf]
    assert got[5:10] == [None] * 5
    assert got[10] == 0.5


def test_ratio_ieee_zero_denominator(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (6.0, 3.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(ratio_ieee("a", "b")).collect()]
    assert got == [math.inf, -math.inf, None, 2.0, None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [0.12, 0.14, 2.5]


def test_fetch_panel_rows_from_file_urls(spark, tmp_path):
    # Made-up panel export with a quoted comma and a trailing newline.
    p = tmp_path / "panel.csv"
    p.write_text('location,date,new_cases,population\n"Bo, X",2021-01-02,5,100\nAr,2021-01-03,inf,\n')
    urls = spark.createDataFrame([(1, p.as_uri())], "fetch_id long, url string")
    rows, rejected = fetch_panel_rows(urls)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        (1, 1, "Bo, X", dt.date(2021, 1, 2), 5.0, None, 100.0),
        (1, 2, "Ar", dt.date(2021, 1, 3), math.inf, None, None),
    ]
    assert rejected.count() == 0


def test_fetch_fails_on_missing_resource(spark, tmp_path):
    urls = spark.createDataFrame([(1, (tmp_path / "absent.csv").as_uri())], "fetch_id long, url string")
    with pytest.raises(Exception):
        rows, _ = fetch_panel_rows(urls)
        rows.collect()
