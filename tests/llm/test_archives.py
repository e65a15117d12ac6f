"""Archives: an exact round trip, revisits, rolled files and their manifest."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from epiframe.llm.archives import read_archive, write_archive

SCHEMA = "page_id long, url string, html string"


def expected(pages: dict, least: int = 0) -> dict:
    """By page: size, digest, kind and the page referred to."""
    last = {}
    for page, html in pages.items():
        last[html or ""] = max(page, last.get(html or "", page))
    rows = {}
    for page, html in pages.items():
        body = (html or "").encode()
        revisit = len(body) >= least and last[html or ""] != page
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        rows[page] = (len(body), digest, "revisit" if revisit else "response", last[html or ""] if revisit else None)
    return rows


def listed(found) -> dict:
    return {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found.collect()}


def test_generated_pages(spark, sf001, tmp_path):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    write_archive(pages, str(tmp_path / "warc"))
    own = {r["page_id"]: r["html"] for r in pages.collect()}
    assert listed(read_archive(spark, str(tmp_path / "warc"))) == expected(own)


@pytest.mark.parametrize("least", [0, 4])
def test_files_roll_and_can_be_written_again(spark, tmp_path, least):
    html = [None, "", "abc", "abc", "longer page", "longer page", "longer page", "café \U0001f600\r\n\r\n", "x" * 300_000]
    pages = spark.createDataFrame([(i, f"http://example.org/{i} é\n", h) for i, h in enumerate(html * 3)], SCHEMA)
    digests = []
    for run in "ab":
        folder = str(tmp_path / run)
        manifest = write_archive(pages.repartition(4), folder, least, file_bytes=1500).collect()
        assert listed(read_archive(spark, folder)) == expected(dict(enumerate(html * 3)), least)
        assert len(manifest) > 4 and sum(r["n_records"] for r in manifest) == len(html) * 3
        for r in manifest:
            data = open(os.path.join(folder, r["file"]), "rb").read()
            assert (len(data), hashlib.sha256(data).hexdigest()) == (r["n_bytes"], r["sha256"])
            assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")
        assert not [f for f in os.listdir(folder) if f.endswith(".tmp")]
        digests.append(sorted(r["sha256"] for r in manifest))
    assert digests[0] == digests[1]


def test_odd_pages(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, "a"), (7, None, "a"), (7, None, "a"), (8, "u", None)], SCHEMA)
    write_archive(pages, str(tmp_path / "odd"))
    got = sorted(((r["page_id"], r["record_type"], r["refers_to"]) for r in read_archive(spark, str(tmp_path / "odd")).collect()), key=str)
    assert got == [(7, "response", None), (7, "response", None), (8, "response", None), (None, "revisit", 7)]
    write_archive(pages.limit(0), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0
