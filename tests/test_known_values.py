"""Cleaning, metrics, checks and summaries on two small made-up feeds, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from epiframe.operators.aggregates import describe_values_by
from epiframe.operators.profile import profile_columns
from epiframe.plans import review
from epiframe.plans.panel import clean_panel, growth_factor_7d, incidence_7d, weekly_case_sums
from epiframe.plans.quality import check_growth_factor, check_incidence_range, check_input

START = dt.date(2021, 1, 1)
INF = math.inf


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [
        (1, "Ecuador", "2021-01-02", 20.0, None, 1000.0), (2, "Ecuador", "2021-01-01", 10.0, None, 1000.0),
        (3, "Ecuador", "2021-01-02", None, 5.0, 1000.0), (4, "Ecuador", "bad", 7.0, None, 1000.0), (5, "Ecuador", None, 8.0, None, 1000.0),
        (6, "Argentina", "2021-01-01", -3.0, 9.0, 2000.0), (7, "Argentina", "2021-01-02", 4.0, 9.0, 0.0), (8, "Peru", "2099-01-01", 1.0, None, None),
        (9, None, "2021-01-01", 1.0, None, 500.0), (10, "ecuador", "2021-01-01", 1.0, None, -5.0),
    ]
    return spark.createDataFrame(rows, "seq long, country string, date string, new_cases double, people_vaccinated double, population double")


@pytest.fixture(scope="module")
def series(spark):
    """Daily rows of each entity from 1 January on; those of G come every other day."""
    cases = {"A": range(1, 17), "G": [2] * 14, "H": [1] * 6 + [None] + [1] * 14, "N": [0] * 13 + [-7], "R": [1] * 7 + [-1] * 7, "S": [2000, 2002], "Z": [0] * 14 + [7]}
    rows = [(e, START + dt.timedelta(i * (1 + (e == "G"))), None if n is None else float(n), 100000.0) for e, values in cases.items() for i, n in enumerate(values)]
    return spark.createDataFrame(rows, "location string, date date, new_cases double, population double")


def by_entity(df, day, value):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r[day] is None, r[day] or START)):
        found.setdefault(r.pais, []).append(r[value])
    return found


def test_cleaning(dirty):
    clean = clean_panel(dirty, ["Ecuador", "Argentina"])
    kept = {(r.location, r.date and r.date.day): (r.new_cases, r.people_vaccinated, r.population) for r in clean.collect()}
    assert kept == {("Ecuador", 1): (10, None, 1000), ("Ecuador", 2): (None, 5, 1000), ("Ecuador", None): (8, None, 1000),
                    ("Argentina", 1): (-3, 9, 2000), ("Argentina", 2): (4, 9, 0)}
    assert by_entity(incidence_7d(clean), "fecha", "incidencia_7d") == {"Argentina": [-150, -150], "Ecuador": [1000, 1000, 900]}
    assert growth_factor_7d(clean).collect() == []
    assert check_incidence_range(incidence_7d(clean)).first().violations == 2

    profile = {(r.columna, r.metrica): r.valor_num for r in profile_columns(clean).collect()}
    stats = lambda column: [profile[column, m] for m in ("nulos", "valores_unicos", "min", "max", "mean")]
    assert stats("new_cases") == [1, 4, -3, 10, 4.75]
    assert stats("people_vaccinated") == [2, 2, 5, 9, 7.67]
    assert stats("population") == [0, 3, 0, 2000, 1000]


def test_input_checks(dirty):
    found = [(r.check_name, r.passed, r.severity, r.violations) for r in check_input(dirty, "2024-01-01").collect()]
    assert sorted(found) == sorted([
        ("no_future", False, "WARN", 1), ("required", False, "ERROR", 1), ("required", False, "ERROR", 2), ("required", False, "ERROR", 1),
        ("unique", False, "WARN", 2), ("positive", False, "ERROR", 2), ("revisions", True, "WARN", 1),
    ])


def test_incidence(series):
    found = by_entity(incidence_7d(series), "fecha", "incidencia_7d")
    assert found["A"] == pytest.approx([1, 1.5, 2, 2.5, 3, 3.5, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13])
    assert found["S"] == pytest.approx([2000, 2001]) and found["H"] == pytest.approx([1] * 21)
    assert check_incidence_range(incidence_7d(series)).first().violations == 6
    assert review.incidence_extremes(incidence_7d(series)).count() == 7
    summary = {r.pais: tuple(r)[1:] for r in review.incidence_summary(incidence_7d(series)).collect()}
    assert summary["A"] == pytest.approx((16, 6.15625, 3.9443, 1, 2.875, 5.5, 9.25, 13), abs=1e-4)


def test_growth(series):
    growth = growth_factor_7d(series)
    found = {(r.pais, r.semana_fin.day): (r.casos_semana, r.factor_crec_7d) for r in growth.collect()}
    assert found == {("A", 14): (77, 2.75), ("A", 15): (84, 2.4), ("A", 16): (91, pytest.approx(13 / 6)), ("G", 27): (14, 1), ("H", 21): (7, 1),
                     ("N", 14): (-7, -INF), ("R", 14): (-7, -1), ("Z", 15): (7, INF)}
    assert check_growth_factor(growth).first().violations == 2
    assert [r.pais for r in review.growth_extremes(growth).collect()] == ["R"]
    assert {r.pais: r.std for r in review.growth_summary(growth).collect()}["G"] is None
    assert {r.pais for r in review.growth_trend(growth).collect()} == {"A", "G", "H", "R"}


def test_weekly_sums(series):
    """A week needs seven values, and is set beside the one seven rows before."""
    found = {(r.pais, r.semana_fin.day): (r.casos_semana, r.casos_semana_prev) for r in weekly_case_sums(series).collect() if r.pais in "AH"}
    assert found["A", 6] == (None, None) and found["A", 7] == (28, None) and found["A", 14] == (77, 28) and found["A", 16] == (91, 42)
    assert found["H", 13] == (None, None) and found["H", 14] == (7, None) and found["H", 20] == (7, None)


def test_most_frequent_value(series):
    """Ties go to the lowest value."""
    found = {r.location: tuple(r)[1:] for r in describe_values_by(series, "location", "new_cases").collect()}
    assert found["R"] == (14, 2, -1, 7) and found["H"] == (20, 1, 1, 20) and found["A"] == (16, 16, 1, 1)
