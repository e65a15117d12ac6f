"""Structure checks of CSV files, against a reader that goes through each file character by character."""

from __future__ import annotations

import os

import pytest

from compare import duck, rows_match
from epiframe.plans.file_checks import check_files, run_validate_feed_files


def plain_check(fetch_id, numbered):
    lines = [line.removesuffix("\r") for _, line in sorted(numbered)]
    missing = max((n for n, _ in numbered), default=-1) + 1 - len(lines)
    odd = sum(line.count('"') for line in lines) % 2 == 1
    if not lines or missing or odd:
        return fetch_id, len(lines), missing, odd, None, None, None, False
    records, quoted = [[""]], False
    for character in "\n".join(lines):
        if character == '"':
            quoted = not quoted
        if not quoted and character == "\n":
            records.append([""])
        elif not quoted and character == ",":
            records[-1].append("")
        else:
            records[-1][-1] += character
    header, *data = records
    sizes = [len(r) for r in data if r != [""]]
    both = {"country", "location"} <= {name.strip('"') for name in header}
    return fetch_id, len(lines), 0, False, len(sizes), sum(n < len(header) for n in sizes), sum(n > len(header) for n in sizes), not both


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_generated_files(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lines = {}
    for fetch_id, number, line in duck(path).execute("SELECT fetch_id, line_no, line FROM feed_lines").fetchall():
        lines.setdefault(fetch_id, []).append((number, line))
    wanted = duck(path).execute(
        "SELECT fetch_id FROM fetches WHERE http_status = 200 AND (contains(url, '/exports/panel-') OR contains(url, '/snapshots/excess-'))").fetchall()
    ok, message = rows_match(run_validate_feed_files(spark, path).collect(), [plain_check(i, lines.get(i, [])) for (i,) in wanted])
    assert ok, message


# Made-up files, each with a defect of its own.
BROKEN = {
    1: ["country,date,new_cases", "Ar,2021-01-01,5", "", '"a, ""b""",2021-01-02', "c,2021-01-03,1,2", '"two', 'lines",2021-01-04,3\r'],
    2: ["country,date", 'Ar,"2021-01-01', "Bo,2021-01-02"],
    3: ["country,location,date", "a,b,2021-01-01"],
    4: [],
    5: ["country,date", None, "Ar,2021-01-01"],
    6: ["country"],
    7: ['"country","date"', "x" * 5000 + ',"' + "y,\n" * 10 + '"'],
}


@pytest.fixture(scope="module")
def broken(spark):
    lines = [(i, n, line) for i, file in BROKEN.items() for n, line in enumerate(file) if line is not None]
    fetches = spark.createDataFrame([(i, "x") for i in BROKEN], "fetch_id long, url string")
    return spark.createDataFrame(lines, "fetch_id long, line_no long, line string"), fetches


def test_defects_stay_in_their_file(broken):
    want = [plain_check(i, [(n, line) for n, line in enumerate(file) if line is not None]) for i, file in BROKEN.items()]
    ok, message = rows_match(check_files(*broken).collect(), want)
    assert ok, message
    assert want[0][4:] == (4, 1, 1, True) and [w[-1] for w in want[1:]] == [False, False, False, False, True, True]
