"""Feed addresses that answer well, late, wrongly or in part. Addresses and answers are made up for the test."""

from __future__ import annotations

import datetime as dt
from http.client import IncompleteRead

import pytest

from epiframe.sources.http_feed import body_lines, download_tasks, fetch_lines, fetch_panel_rows


def test_body_lines_do_not_depend_on_the_chunks():
    for body in (b"", b"\n", b"a", b"a\n", b"a\n\nb\r\nc", b"\n\n"):
        whole = body.removesuffix(b"\n").split(b"\n") if body else []
        if body == b"\n\n":
            whole = [b"", b""]
        for size in (1, 2, 3, 100):
            assert list(body_lines(body[i : i + size] for i in range(0, len(body), size))) == whole, (body, size)


@pytest.fixture(scope="module")
def opener():
    def broken():
        yield b"country,date,new_cases,population\nAr,2021-01-01,1,10\nAr,2021-"
        raise IncompleteRead(b"")

    answers = {
        "good": (200, [b"country,date,new_", b'cases,population\r\n"Bo, X\ny",2021-01-02,inf,1', b"00\r\nAr,2021-02-30,,7"]),
        "missing": (404, [b"country,date\nnot,data\n"]),
        "down": (503, []),
        "empty": (200, []),
        "header": (200, [b"country,date,new_cases,population\n"]),
        "both": (200, [b"country,location,date\na,b,2021-01-01\n"]),
        "long": (200, [b"location,date,new_cases\n", b"Ca,2021-01-03,2\n" * 25_000]),
    }

    def open_made_up(url, timeout):
        if url == "slow" and timeout < 70:
            raise TimeoutError("silent for 70 s")
        if url == "broken":
            return 200, broken()
        return answers[url][0], iter(answers[url][1])

    return open_made_up


@pytest.fixture(scope="module")
def addresses(spark):
    names = ["good", "missing", "down", "empty", "header", "both", "long", "slow", "broken"]
    return spark.createDataFrame(list(enumerate(names)), "fetch_id long, url string")


def test_only_whole_answers_are_read(addresses, opener):
    rows, failures = fetch_panel_rows(addresses, opener=opener, strict=False)
    found = [tuple(r) for r in rows.collect()]
    assert sorted(r for r in found if r[0] != 6) == [
        (0, 1, "Bo, X\ny", dt.date(2021, 1, 2), float("inf"), None, 100.0), (0, 2, "Ar", None, None, None, 7.0)
    ]
    assert sum(r[0] == 6 for r in found) == 25_000
    reasons = {r.fetch_id: r.reason for r in failures.collect()}
    assert reasons.keys() == {1, 2, 5, 7, 8}
    assert reasons[1] == "HTTP status 404" and "silent" in reasons[7] and "IncompleteRead" in reasons[8]


def test_lines_of_short_and_long_answers(addresses, opener):
    lines, _ = fetch_lines(addresses.where("url = 'good' OR url = 'long'"), opener=opener)
    assert {r.fetch_id: r["count"] for r in lines.groupBy("fetch_id").count().collect()} == {0: 4, 6: 25_001}


def test_strict_run_names_the_failure(addresses, opener):
    with pytest.raises(OSError, match="404"):
        fetch_panel_rows(addresses.where("fetch_id < 3"), opener=opener)


def test_no_addresses(addresses):
    rows, failures = fetch_panel_rows(addresses.where("false"))
    assert rows.collect() == failures.collect() == []


def test_many_addresses_share_tasks(spark):
    assert [download_tasks(n, cores=8) for n in (1, 30, 500, 16_000)] == [1, 30, 32, 1000]
    many = spark.range(600).selectExpr("id AS fetch_id", "concat('made-up-', id) AS url")
    lines, failures = fetch_lines(many, opener=lambda url, timeout: (200, iter([url.encode()])))
    assert {(r.fetch_id, r.line) for r in lines.collect()} == {(i, f"made-up-{i}") for i in range(600)}
    assert failures.count() == 0 and len(lines.inputFiles()) <= 38
