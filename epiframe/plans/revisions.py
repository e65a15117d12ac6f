"""A persistent latest-report table: one row per (entity, day), holding
the highest-``seq`` report seen so far.

Downloads are upserted into it one at a time (or several at once: the
upsert keeps the maximum ``seq`` per key, which is associative,
commutative and idempotent, so any grouping and order of downloads, and
any replay, gives the same table as one deduplication of everything).

The table is kept by month of the report day (:mod:`epiframe.sources.bucketed`).
An upsert reads only the months its rows fall into, unions them with the
incoming rows, keeps the highest ``seq`` per key (a map-side partial step cuts a
key repeated across many rows to one row per task before the shuffle) and
rewrites those months as a new version, switched in by one manifest write
that also lists the downloads applied. A stop during an upsert leaves the
previous state in place and the rerun applies the download again.

When many downloads are applied, rewriting months for each would cost as many passes over
the table. :func:`merge_downloads` therefore lands their rows in one pass, as they are
dealt, and applies a download by naming it in the manifest. Readers take the rows of the
named downloads together with the months; after the last download they are sorted into
their months at once.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.transform import coerce_date_column
from epiframe.operators.windows import dedup_keep_last
from epiframe.sources.bucketed import (
    empty_manifest,
    month_bucket,
    read_manifest,
    read_table_buckets,
    table_schema,
    update_buckets,
    write_manifest,
)
from epiframe.sources.publish import own, remove_own
from epiframe.sources.tables import fresh_dir, read_table

KEYS = ("country", "date")
APPLIED = "applied"
CHANGES = "changes"  # [folder, downloads] applied but not yet in their months
LANDED_ROWS = 100_000  # in a file of changes; a task that sorts them takes whole small files, so it holds few rows


def coerce_reports(raw: DataFrame) -> DataFrame:
    """Landed reports with ``date`` as DATE (exactly yyyy-MM-dd naming a
    real day, else NULL) and every other column as landed."""
    return coerce_date_column(raw, "date")


def keep_latest(df: DataFrame, keys: Iterable[str] = KEYS, seq: str = "seq") -> DataFrame:
    """One row per key (NULL equal to NULL): all columns of the row with
    the highest ``seq``. Rows sharing a ``seq`` within a key must be
    identical, which makes the choice unique."""
    return dedup_keep_last(df, list(keys), seq)


def upsert_latest(table_dir: str, incoming: DataFrame, keys: Iterable[str] = KEYS, seq: str = "seq",
                  batch_id: int | None = None, notes: dict | None = None) -> DataFrame:
    """Upsert ``incoming`` (dates already coerced) into the table at
    ``table_dir`` (recording ``batch_id`` and ``notes`` when given) and
    return the table's current rows. ``keys`` include the date."""
    spark = incoming.sparkSession
    settle_changes(spark, table_dir)
    _rewrite_months(table_dir, incoming, keys, seq, batch_id=batch_id, notes=notes)
    return read_latest(spark, table_dir)


def _rewrite_months(table_dir: str, incoming: DataFrame, keys: Iterable[str] = KEYS, seq: str = "seq", **kwargs) -> None:
    keys = list(keys)

    def combine(stored: DataFrame, new: DataFrame) -> DataFrame:
        return keep_latest(stored.select(*new.columns).unionByName(new), keys, seq)

    update_buckets(incoming, table_dir, month_bucket("date"), combine, **kwargs)


def _changes(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Rows of the downloads that are applied but not yet in their months."""
    manifest = read_manifest(spark, table_dir) or {}
    if not manifest.get(CHANGES):
        return None
    folder, downloads = manifest[CHANGES]
    schema = table_schema(spark, table_dir)
    rows = spark.read.schema(schema).parquet(os.path.join(table_dir, folder))
    return rows.where(F.col("fetch_id").isin(downloads)).select(*schema.names)


def settle_changes(spark: SparkSession, table_dir: str) -> None:
    """Sort the changes of applied downloads into their months."""
    changes = _changes(spark, table_dir)
    if changes is not None:
        folder, _ = read_manifest(spark, table_dir)[CHANGES]
        _rewrite_months(table_dir, changes, notes={CHANGES: None})
        remove_own(spark, os.path.join(table_dir, folder))


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rows of a latest-report table."""
    rows, changes = read_table_buckets(spark, table_dir), _changes(spark, table_dir)
    return rows if changes is None else keep_latest(rows.unionByName(changes))


def applied_downloads(spark: SparkSession, table_dir: str) -> set[int]:
    return set((read_manifest(spark, table_dir) or {}).get(APPLIED, []))


def merge_downloads(raw: DataFrame, table_dir: str, per_upsert: int = 1) -> DataFrame:
    """Apply the landed reports download by download (in ``fetch_id``
    order, ``per_upsert`` downloads per upsert) and return the table.

    Downloads already recorded as applied are skipped, so a rerun after a
    stop resumes where it left off. Only the list of
    download ids reaches the driver, never their rows.
    """
    spark = raw.sparkSession
    settle_changes(spark, table_dir)
    reports = coerce_reports(raw)
    ids = sorted(r[0] for r in reports.select("fetch_id").distinct().collect())
    done = applied_downloads(spark, table_dir)
    todo = [i for i in ids if i not in done]
    if todo:
        folder = f"changes-{uuid.uuid4().hex}"
        new = reports.where(~F.col("fetch_id").isin(done))
        new.write.option("maxRecordsPerFile", LANDED_ROWS).parquet(own(os.path.join(table_dir, folder)))
        manifest = read_manifest(spark, table_dir) or empty_manifest(month_bucket("date")) | {"schema": json.loads(reports.schema.json())}
        for end in range(per_upsert, len(todo) + per_upsert, per_upsert):
            applied = todo[:end]
            write_manifest(spark, table_dir, manifest | {APPLIED: sorted(done.union(applied)), CHANGES: [folder, applied]})
        settle_changes(spark, table_dir)
    if table_schema(spark, table_dir) is None:
        upsert_latest(table_dir, reports)
    return read_latest(spark, table_dir)


def run_merge_feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_downloads(read_table(spark, data_dir, "daily_reports"), fresh_dir(spark, "latest-reports"))
