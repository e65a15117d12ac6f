"""Writing web pages as WARC archives, and reading them back.

Pages are sorted by id and cut into ranges of about equal size. Each range
is written by one task as a run of files, a new one whenever the compressed
size passes a limit. A page whose payload equals that of a page with a larger
id becomes a revisit record that refers to it. A file is written under a
temporary name and renamed when complete; the files of the archive are those
its manifest lists, written last. The same pages always give the same files,
so a task that runs again replaces its files with equal ones.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.storage import stored
from epiframe.sources.tables import fresh_dir, read_table

FILE_BYTES = 256 << 20
RANGE_BYTES = 1 << 30
SAMPLE_ROWS = 20_000
ARCHIVED_AT = "2024-01-01T00:00:00Z"
MANIFEST = "manifest.parquet"
MANIFEST_FIELDS = "file string, n_records long, n_bytes long, sha256 string"


def _open_fs(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: WARC headers, HTTP headers and, unless it is a revisit, the payload."""
    digest = _digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = quote(url, safe="".join(map(chr, range(0x21, 0x7F)))) if url else f"urn:page:{page_id}"
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id, digest)}",
        f"WARC-Date: {ARCHIVED_AT}", f"WARC-Target-URI: {address}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{_digest(block)}", f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        head.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_id(refers_to, digest)}", f"X-Refers-To-Page-ID: {refers_to}",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Files:
    """Writes records to numbered files of one range, each under a temporary name first."""

    def __init__(self, folder: str, limit: int):
        (self.fs, self.folder), self.limit, self.out, self.count = _open_fs(folder), limit, None, 0

    def add(self, part: int, record: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.name, self.temporary = f"part-{part:06d}-{self.count:05d}.warc.gz", f"{self.folder}/.{uuid.uuid4().hex}.tmp"
            self.out, self.records, self.size, self.sha = self.fs.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
        member = gzip.compress(record, 6, mtime=0)
        self.out.write(member)
        self.sha.update(member)
        self.records, self.size = self.records + 1, self.size + len(member)
        if self.size >= self.limit:
            yield self.close()

    def close(self) -> tuple:
        self.out.close()
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        self.out, self.count = None, self.count + 1
        return self.name, self.records, self.size, self.sha.hexdigest()


def _rows(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], f.type) for i, f in enumerate(schema)], schema=schema)


_MANIFEST = pa.schema([("file", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64()), ("sha256", pa.string())])


def write_archive(pages: DataFrame, folder: str, min_shared_bytes: int = 0, file_bytes: int = FILE_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC files in a new ``folder``.

    Returns the manifest: file name, records, bytes and SHA-256 of each
    file. A NULL html is an empty payload. Of the pages with one payload of
    at least ``min_shared_bytes``, that with the largest id is a response
    and the others are revisits of it; rows that repeat the largest id are
    responses too. Pages without an id come first. Other columns are
    ignored. ``folder`` must be new and reached by every executor.
    """
    target, path = _open_fs(folder)
    target.create_dir(path, recursive=True)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page = F.col("page_id").cast("long").alias("page_id")
    small = stored(pages.select(page, F.length(payload).alias("n"), F.sha1(payload).alias("digest")), "payloads")

    rows, size = small.agg(F.count("*"), F.sum("n")).first()
    every = max(1, rows // SAMPLE_ROWS)
    ids = sorted(r[0] for r in small.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).where("page_id IS NOT NULL").select("page_id").collect())
    parts = max(pages.sparkSession.sparkContext.defaultParallelism, -(-(size or 0) // range_bytes))
    bounds = np.array([ids[len(ids) * i // parts] for i in range(1, parts)] if ids else [], np.int64)

    groups = small.where(F.col("n") >= min_shared_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = small.join(groups, "digest").where("page_id < refers_to OR page_id IS NULL").select("page_id", "digest", "refers_to").distinct()
    # each revisit's mark goes to the writer ahead of its page, so that the payloads are sorted once
    marks = revisits.select("page_id", F.lit(0).alias("kind"), F.col("digest").alias("url"), F.lit(None).cast("binary").alias("payload"), "refers_to")
    records = pages.select(page, F.lit(1).alias("kind"), "url", payload.alias("payload"), F.lit(None).cast("long").alias("refers_to"))

    @F.pandas_udf("int")
    def part_of(page_id):
        return page_id.__class__(np.where(page_id.isna(), 0, np.searchsorted(bounds, page_id.fillna(0).to_numpy(np.int64), "right")).astype(np.int32))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, part, found = None, None, []
        last, shared = None, {}
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(6))):
                at, page_id, kind, url, body, refers_to = (x.as_py() for x in row)
                if at != part:
                    if files and files.out:
                        found.append(files.close())
                    files, part = _Files(folder, file_bytes), at
                if page_id != last:
                    last, shared = page_id, {}
                if kind == 0:
                    shared[url] = refers_to
                else:
                    first = shared.get(hashlib.sha1(body).hexdigest()) if shared else None
                    found += files.add(part, _record(page_id, url, body, first))
        if files and files.out:
            found.append(files.close())
        yield _rows(found, _MANIFEST)

    manifest = (
        marks.union(records).select(part_of("page_id").alias("part"), "page_id", "kind", "url", "payload", "refers_to")
        .repartitionById(parts, "part").sortWithinPartitions("part", "page_id", "kind", "url", F.sha1("payload"))
        .mapInArrow(write, MANIFEST_FIELDS)
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return pages.sparkSession.read.schema(MANIFEST_FIELDS).parquet(f"{folder}/{MANIFEST}")


def _members(stream) -> Iterator[bytes]:
    """The records of a file, one gzip member each."""
    unzip, record = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            record.append(unzip.decompress(data))
            data = unzip.unused_data
            if unzip.eof:
                yield b"".join(record)
                unzip, record = zlib.decompressobj(31), []
    if any(record):
        raise ValueError("the file ends inside a record")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of the archive that ``folder``'s manifest lists.

    Returns ``(page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, payload)``; a revisit has the size and digest of the payload
    that it refers to, and no payload. Fails if a block or a payload does
    not match its digest.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def parse(record: bytes) -> tuple:
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[: int(fields["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        if fields["WARC-Block-Digest"] != f"sha1:{_digest(block)}" or kind == "response" and _digest(payload) != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        number = lambda name: int(fields[name]) if name in fields else None
        return number("X-Page-ID"), fields["WARC-Target-URI"], kind, size, digest, number("X-Refers-To-Page-ID"), payload if kind == "response" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_fs(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    held, size = [], 0
                    for record in _members(stream):
                        held.append(parse(record))
                        size += len(record)
                        if size > 8 << 20:
                            yield _rows(held, schema)
                            held, size = [], 0
                    yield _rows(held, schema)

    files = spark.read.schema(MANIFEST_FIELDS).parquet(f"{folder}/{MANIFEST}").select("file")
    fields = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(read, fields)


def run_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all ``pages`` and list the records read back."""
    folder = fresh_dir(spark, "archive")
    write_archive(read_table(spark, sf_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
