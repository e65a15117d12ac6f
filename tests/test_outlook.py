"""Carried totals, running sums, delays, merged names and compared sources, against plain loops over all rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from compare import duck, rows_match
from csv_brute import day, files, number
from epiframe.plans import names, outlook


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def finite(x):
    return x if x is not None and math.isfinite(x) else None


def some(x):
    return None if x is not None and math.isnan(x) else x


def reports(folder):
    """``(seq, fetch_id, country, day, new_cases, people_vaccinated, population)`` as landed."""
    found = duck(folder).execute("SELECT seq, fetch_id, country, date, new_cases, people_vaccinated, population FROM daily_reports").fetchall()
    return [(*r[:3], day(r[3]), *r[4:]) for r in found]


def panel(rows, name=lambda x: x):
    """Last report of each entity and day."""
    last = {}
    for seq, _, country, date, *values in rows:
        if country is not None and last.get(key := (name(country), date), (-1,))[0] <= seq:
            last[key] = seq, *map(some, values)
    return {key: values[1:] for key, values in last.items()}


def check(got, want):
    ok, message = rows_match(got.collect(), list(want))
    assert ok, message


def series(clean):
    """Dated rows by entity, in order of days."""
    by_entity = defaultdict(list)
    for (entity, date), values in clean.items():
        if date:
            by_entity[entity].append((date, *values))
    return {entity: sorted(rows, key=lambda r: r[0]) for entity, rows in by_entity.items()}


def test_vaccination_coverage(spark, folder):
    want = []
    for entity, rows in series(panel(reports(folder))).items():
        total = since = people = None
        for date, _, vaccinated, population in rows:
            if finite(vaccinated) is not None:
                total, since = vaccinated, date
            if (finite(population) or 0) > 0:
                people = population
            want.append((entity, date, total, since, None if total is None or people is None else 100 * total / people))
    check(outlook.run_vaccination_coverage(spark, folder), want)


def test_mortality_against_cases(spark, folder):
    rows, want = series(panel(reports(folder))), []
    for entity, text, excess, confirmed in set(duck(folder).execute(
        "SELECT entity, day, excess_deaths_per_100k, confirmed_deaths_per_100k FROM snapshot_measures").fetchall()):
        known = [r for r in rows.get(entity, []) if day(text) and r[0] <= day(text)]
        cases = [r[1] for r in known if finite(r[1]) is not None]
        people = [r[3] for r in known if (finite(r[3]) or 0) > 0]
        excess, confirmed = finite(excess), finite(confirmed)
        want.append((entity, text, 100000 * sum(cases) / people[-1] if cases and people else None, excess, confirmed,
                     None if excess is None or confirmed is None else excess - confirmed))
    check(outlook.run_mortality_against_cases(spark, folder), want)


def test_snapshot_on_and_before_the_first_report(spark):
    """Rows made up for the test: same-day reports count, later ones do not, and odd days have no cases."""
    schema = "location string, date date, new_cases double, people_vaccinated double, population double"
    clean = spark.createDataFrame([("a", dt.date(2021, 1, d), float(d), None, p) for d, p in [(2, 0.0), (3, 1000.0), (4, 2000.0)]], schema)
    snapshots = spark.createDataFrame(
        [("a", "2021-01-01", 1.0, 2.0), ("a", "2021-01-02", 1.0, None), ("a", "2021-01-03", 5.0, 2.0), ("a", "2021-1-3", 5.0, 2.0), ("b", "2021-01-03", 5.0, math.inf)],
        "entity string, day string, excess_deaths_per_100k double, confirmed_deaths_per_100k double")
    got = {(r.entity, r.day): (r.cases_per_100k, r.unrecorded_deaths_per_100k) for r in outlook.mortality_against_cases(snapshots, clean).collect()}
    assert got == {("a", "2021-01-01"): (None, -1.0), ("a", "2021-01-02"): (None, None), ("a", "2021-01-03"): (500.0, 3.0),
                   ("a", "2021-1-3"): (None, 3.0), ("b", "2021-01-03"): (None, None)}


def test_case_completeness_by_delay(spark, folder):
    finished = dict(duck(folder).execute("SELECT fetch_id, CAST(fetched_at AS DATE) FROM fetches").fetchall())
    arrived = defaultdict(lambda: defaultdict(list))
    for seq, fetch_id, country, date, cases, *_ in reports(folder):
        if country is not None and date and fetch_id in finished and (delay := (finished[fetch_id] - date).days) >= 0:
            arrived[country][date].append((delay, seq, finite(cases) or 0.0))
    want = []
    for country, days in arrived.items():
        last = lambda rows, by: max((r for r in rows if r[0] <= by), key=lambda r: r[1], default=(0, 0, None))[2]
        final = sum(last(rows, 10**9) for rows in days.values())
        for delay in {r[0] for rows in days.values() for r in rows}:
            values = [v for rows in days.values() if (v := last(rows, delay)) is not None]
            want.append((country, delay, len(values), sum(values), final, sum(values) / final if final else None))
    check(outlook.run_case_completeness_by_delay(spark, folder), want)


def test_panel_with_merged_names(spark, folder):
    form = lambda x: " ".join(re.split(r"\s+", unicodedata.normalize("NFC", x).lower())).strip()
    rows = reports(folder)
    counts = Counter(country for _, country in {(r[0], r[2]) for r in rows} if country is not None)
    best = {}
    for spelling in sorted(counts, key=lambda c: (-counts[c], c)):
        best.setdefault(form(spelling), spelling)
    assert len(best) < len(counts)
    merged = panel(rows, lambda country: best[form(country)])
    check(names.run_panel_with_merged_names(spark, folder), [(*key, *values) for key, values in merged.items()])


def test_compare_feed_sources(spark, folder):
    feed = {key: values[0] for key, values in panel(reports(folder)).items()}
    order = dict(duck(folder).execute("SELECT fetch_id, fetched_at FROM fetches").fetchall())
    landed = []
    for fetch_id, (head, *records) in files(folder, "/exports/panel-").items():
        if not {"country", "location"} <= set(head):
            for n, record in enumerate(records):
                get = dict(zip(head, record)).get
                landed.append((order[fetch_id], fetch_id, n, get("country", get("location")), day(get("date")), number(get("new_cases"))))
    other = {(r[3], r[4]): r[5] for r in sorted(landed, key=lambda r: r[:3]) if r[3] is not None}
    status = lambda k: "only_feed" if k not in other else "only_files" if k not in feed else "equal" if feed[k] == other[k] else "different"
    check(outlook.run_compare_feed_sources(spark, folder), [(*k, status(k), feed.get(k), other.get(k)) for k in feed.keys() | other.keys()])
