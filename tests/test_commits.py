"""Commits stopped at each inner step lose nothing, and replaced versions go."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_match
from epiframe.plans import revisions
from epiframe.plans.revisions import coerce_reports, keep_latest, merge_downloads, read_latest
from epiframe.sources import publish as storage
from epiframe.sources.publish import publish, read_published

REPORT = "fetch_id long, seq long, country string, date string, new_cases double"


class Stopped(RuntimeError):
    pass


class StoppingFiles:
    """A file system that stops at the nth call of one kind."""

    def __init__(self, files, step: str, left: list[int]):
        self.files, self.step, self.left = files, step, left

    def __getattr__(self, name):
        def call(*args):
            if name == self.step:
                self.left[0] -= 1
                if self.left[0] == 0:
                    raise Stopped(name)
            return getattr(self.files, name)(*args)

        return call


def stop_at(monkeypatch, step: str, nth: int) -> None:
    real, left = storage._fs, [nth]

    def files(spark, path):
        fs, target, jvm = real(spark, path)
        return StoppingFiles(fs, step, left), target, jvm

    monkeypatch.setattr(storage, "_fs", files)


def reports(spark, days=40, downloads=4):
    """Made-up reports: each download revises the days of the one before."""
    start = dt.date(2021, 1, 1)
    rows = [(f, f * 1000 + d, "A", str(start + dt.timedelta(d)), float(f)) for f in range(downloads) for d in range(f * 7, days)]
    return spark.createDataFrame([*rows, (9, 9999, "A", "no date", 1.0)], REPORT)


@pytest.mark.parametrize("step, nth", [("create", 2), ("rename", 2), ("rename", 3), ("delete", 1)])
def test_merge_stopped_inside_a_commit(spark, tmp_path, monkeypatch, step, nth):
    raw, table = reports(spark), str(tmp_path / "latest")
    with monkeypatch.context() as patch:
        stop_at(patch, step, nth)
        with pytest.raises(Stopped):
            merge_downloads(raw, table)
    assert read_latest(spark, table).count() >= 40  # readers still see a whole state
    ok, msg = rows_match(merge_downloads(raw, table).collect(), keep_latest(coerce_reports(raw)).collect())
    assert ok, msg


@pytest.mark.parametrize("step", ["create", "rename"])
def test_publication_stopped_inside_a_commit(spark, tmp_path, monkeypatch, step):
    target = str(tmp_path / "data")
    publish(spark.range(5), target)
    with monkeypatch.context() as patch:
        stop_at(patch, step, 1)
        with pytest.raises(Stopped):
            publish(spark.range(9), target)
    assert read_published(spark, target).count() == 5
    publish(spark.range(9), target)
    assert read_published(spark, target).count() == 9


def test_one_version_is_left(spark, tmp_path):
    target = str(tmp_path / "data")
    for n in (3, 4, 5):
        publish(spark.range(n), target)
    assert len([f for f in os.listdir(target) if f.startswith("v-")]) == 1


def test_not_a_number_is_no_finite_value(spark):
    from epiframe.functions.columns import inf_to_null

    values = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.0,)], "x double")
    assert sorted((r[0] for r in values.select(inf_to_null("x")).collect()), key=str) == [1.0, None, None]


def test_merge_rewrites_months_once_for_all_downloads(spark, tmp_path, monkeypatch):
    """Each download is applied by itself, and a reader between two of them sees those applied so far."""
    raw, table, seen, rewrites = reports(spark), str(tmp_path / "latest"), [], []
    commit, rewrite = revisions.write_manifest, revisions.update_buckets

    def committed(*args):
        commit(*args)
        seen.append(read_latest(spark, table).agg({"fetch_id": "max"}).first()[0])

    monkeypatch.setattr(revisions, "write_manifest", committed)
    monkeypatch.setattr(revisions, "update_buckets", lambda *args, **kwargs: rewrites.append(rewrite(*args, **kwargs)))
    merge_downloads(raw, table)
    assert seen == [0, 1, 2, 3, 9] and len(rewrites) == 1


def test_downloads_are_landed_as_they_are_dealt(spark, tmp_path, monkeypatch):
    """Landing writes a file for each part of the reports, however many downloads they come from."""
    raw, table, landed = reports(spark).coalesce(2), tmp_path / "latest", []
    commit = revisions.write_manifest

    def committed(*args):
        landed.append(len(list(table.glob("changes-*/**/*.parquet"))))
        commit(*args)

    monkeypatch.setattr(revisions, "write_manifest", committed)
    got = merge_downloads(raw, str(table)).collect()
    assert set(landed) == {2}
    ok, msg = rows_match(got, keep_latest(coerce_reports(raw)).collect())
    assert ok, msg


def test_latest_reports_are_shuffled_once_and_as_they_are(spark):
    """Rows made up for the test: keys without a value are equal to each other, and a repeated row counts once."""
    rows = [(1, 1, None, "2021-01-01", 1.0), (2, 2, None, "2021-01-01", None), (2, 2, None, "2021-01-01", None),
            (1, 3, "A", "no date", 3.0), (1, 4, "A", None, 4.0), (1, 5, None, None, 5.0)]
    latest = keep_latest(coerce_reports(spark.createDataFrame(rows, REPORT)))
    assert latest.columns == ["fetch_id", "seq", "country", "date", "new_cases"]
    assert sorted(r["seq"] for r in latest.collect()) == [2, 4, 5]
    assert latest.where("seq = 2").first()["new_cases"] is None
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan and "WindowGroupLimit" in plan
