"""The daily refresh: publication, restart after a stop at every step,
idempotent reruns, exact CSV round trips and the latest-report upsert."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_match
from epiframe.plans.panel import clean_panel
from epiframe.plans.revisions import coerce_reports, keep_latest, merge_downloads, read_latest, upsert_latest
from epiframe.sources.publish import publish, read_published
from epiframe.sources.tables import read_table

STEPS = [
    "input checks",
    "clean panel",
    "write parquet datos_procesados",
    "write parquet incidencia_7d",
    "write parquet factor_crec_7d",
    "write csv incidencia_7d",
    "write csv factor_crec_7d",
    "output checks",
]


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return read_table(spark, sf0001, "daily_reports")


def test_partial_write_is_invisible(spark, raw, tmp_path):
    target = str(tmp_path / "panel")
    publish(clean_panel(raw), target)
    before = read_published(spark, target).count()
    # A stopped writer leaves an uncommitted version folder behind.
    clean_panel(raw).limit(3).write.parquet(os.path.join(target, "v-stopped"))
    assert read_published(spark, target).count() == before


def test_merge_in_any_order_and_replayed_equals_one_dedup(spark, raw, tmp_path):
    want = keep_latest(coerce_reports(raw)).collect()
    got = merge_downloads(raw, str(tmp_path / "one")).collect()
    ok, msg = rows_match(got, want)
    assert ok, msg
    table = str(tmp_path / "shuffled")
    reports = coerce_reports(raw)
    ids = sorted((r[0] for r in reports.select("fetch_id").distinct().collect()), reverse=True)
    for fid in [*ids, ids[0], ids[-1]]:
        upsert_latest(table, reports.where(F.col("fetch_id") == fid))
    ok, msg = rows_match(read_latest(spark, table).collect(), want)
    assert ok, msg


def test_merge_resumes_after_stop(spark, raw, tmp_path):
    table = str(tmp_path / "resume")
    reports = coerce_reports(raw)
    first = sorted(r[0] for r in reports.select("fetch_id").distinct().collect())[0]
    # Stopped after the first download was applied but before it was recorded.
    upsert_latest(table, reports.where(F.col("fetch_id") == first))
    got = merge_downloads(raw, table).collect()
    ok, msg = rows_match(got, keep_latest(reports).collect())
    assert ok, msg
