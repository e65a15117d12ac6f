"""Publishing datasets so that readers never see a partial output.

Each dataset lives in its own folder. A write goes to a new version
subfolder that no reader looks at; only when Spark has committed it is the
dataset's ``_LATEST`` state switched to it. States are small numbered files:
a new one is written under a temporary name and renamed to the next number,
and readers take the highest. Nothing is deleted before that, so a job stopped
at any moment leaves the earlier state in place. Afterwards versions that the
new state replaces are removed if this run wrote them; those of earlier runs
are left to the table's owner. A dataset has one writer at a time.

Read a dataset with :func:`read_published`, or with any reader from the folder
that :func:`current_version` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from epiframe.sources.csv_io import read_csv_typed, write_csv
from epiframe.sources.tables import fresh_dir

POINTER = "_LATEST"
_written: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _states(fs, folder) -> list[tuple[int, object]]:
    """The numbered states in ``folder``, oldest first."""
    if not fs.exists(folder):
        return []
    paths = [status.getPath() for status in fs.listStatus(folder)]
    return sorted((int(p.getName()), p) for p in paths if p.getName().isdigit())


def write_state(spark: SparkSession, path: str, text: str) -> None:
    """Make one line of text the current state at ``path``."""
    fs, folder, jvm = _fs(spark, path)
    known = _states(fs, folder)
    target = os.path.join(path, f"{known[-1][0] + 1 if known else 0:012d}")
    temporary = jvm.org.apache.hadoop.fs.Path(path, f".{uuid.uuid4().hex}.tmp")
    out = fs.create(temporary, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(temporary, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"{target} could not be written")
    _written.add(target)
    for number, _ in known[:-1]:  # a reader may be about to open the last one
        remove_own(spark, os.path.join(path, f"{number:012d}"))


def read_state(spark: SparkSession, path: str) -> str | None:
    """The current state at ``path``, or None if there is none yet."""
    fs, folder, jvm = _fs(spark, path)
    known = _states(fs, folder)
    if not known:
        return None
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(known[-1][1]), "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def own(path: str) -> str:
    """Note that this run writes ``path``, so that it may remove it later."""
    _written.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder if this run wrote it."""
    if path in _written:
        fs, target, _ = _fs(spark, path)
        fs.delete(target, True)
        _written.discard(path)


def current_version(spark: SparkSession, dataset_dir: str) -> str | None:
    """Path of the committed version of a dataset, or None if none yet."""
    name = read_state(spark, os.path.join(dataset_dir, POINTER))
    return None if name is None else os.path.join(dataset_dir, name)


def publish(df: DataFrame, dataset_dir: str, fmt: str = "parquet", version: str | None = None) -> str:
    """Write ``df`` as a new version of ``dataset_dir`` and make it current.
    Returns the version's path."""
    spark = df.sparkSession
    name = version or f"v-{uuid.uuid4().hex}"
    earlier = current_version(spark, dataset_dir)
    target = own(os.path.join(dataset_dir, name))
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(target)
    elif fmt == "csv":
        write_csv(df, target, mode="errorifexists")
    else:
        raise ValueError(f"unknown format {fmt!r}")
    write_state(spark, os.path.join(dataset_dir, POINTER), name)
    if earlier:
        remove_own(spark, earlier)
    return target


def read_published(spark: SparkSession, dataset_dir: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the current version of a published dataset."""
    path = current_version(spark, dataset_dir)
    if path is None:
        raise FileNotFoundError(f"nothing published in {dataset_dir}")
    if fmt == "csv":
        return read_csv_typed(spark, path, schema)
    return spark.read.parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and return
    the table read back, so later consumers start from the written rows
    instead of recomputing (and re-shuffling) its lineage."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
