"""Texts for the operators: rows made up for the tests, with odd ones among them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, (ROOT, os.environ.get("PYTHONPATH"))))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


@pytest.fixture(scope="session")
def texts(documents):
    """Text by id of the generated documents."""
    return dict(map(tuple, documents.select("doc_id", "text").collect()))


@pytest.fixture(scope="session")
def make(spark):
    """Makes documents of texts, numbered from 1."""

    def build(texts, source="web"):
        rows = [(i, t, "en", source, len(t or "")) for i, t in enumerate(texts, 1)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd(spark):
    """Rows without id, text, language or source, repeated rows, and one long text."""
    rows = [
        (None, "a row without an id that has words", "en", "web", 1), (1, None, None, None, None), (2, "", "en", None, 0),
        (3, " \n\t ", "xx", "", 4), (4, "same row twice", "en", "web", 14), (4, "same row twice", "en", "web", 14),
        (5, "word " * 200_000, "en", "web", 1_000_000), (6, "é\U0001f600 中文 x", "fr", "web", 6),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing():
    """Adds columns whose names an operator might use itself."""
    return lambda docs, *names: docs.withColumns({name: F.lit("own") for name in names})
