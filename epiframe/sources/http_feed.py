"""Downloading feed addresses on the executors.

Addresses are shared out among tasks, a few to each, so downloads run side by side and
a lost task repeats its own addresses only. An answer is read as a stream and handed on line by line, whatever its
size. An address fails if it answers with an HTTP error, stays silent for longer than the
time limit or breaks off; its lines are then left out altogether, so neither an error
page nor half a file is read as data.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.plans.ingest import panel_file_rows
from epiframe.sources.publish import materialize

TIMEOUT_SECONDS = 60
CHUNK_BYTES = 1 << 20
BATCH_LINES = 10_000
TASK_ADDRESSES = 16  # silent addresses hold up no more than the others of their task
ANSWER_SCHEMA = "fetch_id BIGINT, line_no BIGINT, line STRING, http_status INT, error STRING"

#: Opens an address with a time limit for each silence; gives the HTTP status and the body in chunks.
Opener = Callable[[str, float], tuple[int, Iterator[bytes]]]


def open_url(url: str, timeout: float) -> tuple[int, Iterator[bytes]]:
    try:
        answer = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error:
        return error.code, iter(())
    return getattr(answer, "status", None) or 200, iter(lambda: answer.read(CHUNK_BYTES), b"")


def body_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Lines of a body without their line feeds; a last line needs none."""
    begun: list[bytes] = []
    for chunk in chunks:
        first, *others = chunk.split(b"\n")
        begun.append(first)
        if others:
            yield b"".join(begun)
            yield from others[:-1]
            begun = others[-1:]
    if last := b"".join(begun):
        yield last


def _answer(fetch_id: int, url: str, timeout: float, opener: Opener) -> Iterator[pa.RecordBatch]:
    """The lines of one address, or after a failure a row that tells the error."""

    def rows(first: int, lines: list[str | None], status: int | None, error: str | None = None) -> pa.RecordBatch:
        n = len(lines)
        numbers = pa.array(range(first, first + n), pa.int64())
        columns = [pa.array([fetch_id] * n, pa.int64()), numbers, pa.array(lines, pa.string()),
                   pa.array([status] * n, pa.int32()), pa.array([error] * n, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["fetch_id", "line_no", "line", "http_status", "error"])

    status, first, lines = None, 0, []
    try:
        status, chunks = opener(url, timeout)
        if status >= 400:
            yield rows(0, [None], status, f"HTTP status {status}")
            return
        for line in body_lines(chunks):
            lines.append(line.decode("utf-8", "replace"))
            if len(lines) == BATCH_LINES:
                yield rows(first, lines, status)
                first, lines = first + len(lines), []
        yield rows(first, lines, status)
    except (OSError, HTTPException) as error:  # time limits, refused and broken connections
        yield rows(0, [None], status, f"{type(error).__name__}: {error}")


def download_tasks(addresses: int, cores: int) -> int:
    """How many tasks share the addresses: one for each while they are few, later one for ``TASK_ADDRESSES``."""
    return max(min(addresses, 4 * cores), -(-addresses // TASK_ADDRESSES))


def fetch_lines(addresses: DataFrame, timeout: float = TIMEOUT_SECONDS, opener: Opener = open_url) -> tuple[DataFrame, DataFrame]:
    """Download every ``(fetch_id, url)``, each id once.

    Returns ``(lines, failures)``: ``(fetch_id, line_no, line)`` of the
    addresses that answered in full, and ``(fetch_id, http_status, error)`` of
    the others. The answers are stored first, so nothing is downloaded twice.
    Only the number of addresses reaches the driver.
    """
    spark = addresses.sparkSession
    wanted = addresses.select(F.col("fetch_id").cast("bigint"), "url")
    count = wanted.count()
    if not count:
        nothing = spark.createDataFrame([], ANSWER_SCHEMA)
        return nothing.select("fetch_id", "line_no", "line"), nothing.select("fetch_id", "http_status", "error")

    def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.to_pylist():
                yield from _answer(address["fetch_id"], address["url"], timeout, opener)

    shared_out = wanted.repartition(download_tasks(count, spark.sparkContext.defaultParallelism))
    answers = materialize(shared_out.mapInArrow(download, ANSWER_SCHEMA), "answers")
    failures = answers.where("error IS NOT NULL").select("fetch_id", "http_status", "error")
    lines = answers.where("error IS NULL").select("fetch_id", "line_no", "line")
    return lines.join(F.broadcast(failures), "fetch_id", "left_anti"), failures  # a row for an address at most


def fetch_panel_rows(addresses: DataFrame, timeout: float = TIMEOUT_SECONDS, opener: Opener = open_url,
                     strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """Download panel files and parse each by its own header into raw panel rows.

    Returns ``(rows, failures)``: rows as
    :func:`epiframe.plans.ingest.panel_file_rows` gives them, and
    ``(fetch_id, reason)`` of the addresses that failed or whose header names
    both ``country`` and ``location``. By default an address that failed raises an
    error; without ``strict`` the others are read. Empty and header-only answers have no rows.
    """
    lines, failed = fetch_lines(addresses, timeout, opener)
    if strict and (first := failed.orderBy("fetch_id").first()):
        raise OSError(f"{failed.count()} addresses failed, the first of them {first.fetch_id}: {first.error}")
    rows, rejected = panel_file_rows(lines, addresses, url_part=None)
    return rows, failed.select("fetch_id", F.col("error").alias("reason")).unionByName(rejected)
