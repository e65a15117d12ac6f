"""Loading the landed tables and finding the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where a landed table lies: a Parquet file, or a folder of them."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    On a cluster this is ``spark.checkpoint.dir``, which every executor can
    reach. When a local session names none, a fresh
    folder is made and registered as the checkpoint folder, so the rest of
    the job sees one consistent setting.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor reaches")
        d = tempfile.mkdtemp(prefix="epiframe-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return d


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`work_dir` for one run's outputs."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
