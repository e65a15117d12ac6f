"""Exactly-once outputs of micro-batches.

Two layouts, both driven by the micro-batch id Spark hands to
``foreachBatch``:

* a *versioned* dataset (see :mod:`epiframe.sources.publish`) whose
  committed version is named after the last applied batch, so a replayed
  batch is recognised and skipped;
* an *appended* dataset: one folder per batch plus a committed list, so
  readers see only whole batches and a replayed batch is written once.

A stop between a write and its commit leaves an unlisted folder behind
that no reader looks at; the replay writes a new one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epiframe.sources.publish import POINTER, publish, read_state, write_state

COMMITTED = "_BATCHES"


def version_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def committed_batch(spark: SparkSession, dataset_dir: str) -> int:
    """The id of the batch the dataset's current version comes from, or -1."""
    name = read_state(spark, os.path.join(dataset_dir, POINTER))
    if not name or not name.startswith("batch-"):
        return -1
    return int(name.split("-")[1])


def publish_batch(df: DataFrame, dataset_dir: str, batch_id: int) -> None:
    """Publish ``df`` as the version of ``batch_id``."""
    publish(df, dataset_dir, version=version_name(batch_id))


def committed_batches(spark: SparkSession, dataset_dir: str) -> list[str]:
    text = read_state(spark, os.path.join(dataset_dir, COMMITTED))
    return [x for x in text.split(",") if x] if text else []


def append_batch(df: DataFrame, dataset_dir: str, batch_id: int) -> bool:
    """Write ``df`` as the rows of ``batch_id`` unless that batch is
    already committed; returns whether it was written."""
    spark = df.sparkSession
    done = committed_batches(spark, dataset_dir)
    if any(int(name.split("-")[1]) == batch_id for name in done):
        return False
    name = version_name(batch_id)
    df.write.mode("errorifexists").parquet(os.path.join(dataset_dir, name))
    write_state(spark, os.path.join(dataset_dir, COMMITTED), ",".join([*done, name]))
    return True


def read_appended(spark: SparkSession, dataset_dir: str, schema: T.StructType) -> DataFrame:
    """All committed batches of an appended dataset."""
    names = committed_batches(spark, dataset_dir)
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(dataset_dir, n) for n in names])
