"""Toxicity: accuracy on labelled documents that the models have not seen, and the models against a plain loop."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.llm.toxicity import SHARED_WEIGHT, _ratios, fit_toxicity, toxicity


def test_held_out_documents(spark, data_root, odd, empty):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic IS NOT NULL").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(3)) == 0
    model = fit_toxicity(docs.join(labels.where(~held_out), "doc_id"))
    rows = toxicity(docs, model).join(labels.where(held_out), "doc_id").collect()
    toxic, ordinary = ([r["score"] for r in rows if r["label"] == c] for c in (1, 0))
    assert len(toxic) > 20
    better = sum((a > b) + 0.5 * (a == b) for a in toxic for b in ordinary) / len(toxic) / len(ordinary)
    assert better > 0.9  # from fewer than 200 toxic texts
    assert sum(r["predicted"] for r in rows if r["label"] == 0) < 0.02 * len(ordinary)

    scores = toxicity(odd, model).collect()
    assert len(scores) == odd.count() and all(0 <= r["score"] <= 1 for r in scores)
    assert all(r["predicted"] == 0 for r in scores if r["doc_id"] in (1, 2, 3))
    assert toxicity(empty, model).collect() == []


def test_no_labelled_rows(empty, make):
    model = fit_toxicity(empty.select("doc_id", "text", F.lit(0).alias("label")))
    assert all(r["predicted"] == 0 for r in toxicity(make(["any text", None]), model).collect())


def test_order_of_rows_does_not_matter(spark):
    rows = [(i, f"{'awful nasty' if i % 4 == 0 else 'calm friendly'} words number {i}", int(i % 4 == 0)) for i in range(1200)]
    fit = lambda key: fit_toxicity(spark.createDataFrame(sorted(rows, key=key), "doc_id long, text string, label int").coalesce(1), calibration_rows=60)
    toxic_first, toxic_last = fit(lambda r: -r[2]), fit(lambda r: r[2])
    assert toxic_first.weights == pytest.approx(toxic_last.weights, rel=1e-6)


def test_words_beyond_ascii(spark):
    """Made-up Cyrillic texts whose words have equal lengths in both classes."""
    bad, good, plain = ["гадкий", "мерзко", "дрянно"], ["добрый", "светло", "уютный"], ["слово", "город", "берег", "ветер"]
    text = lambda i, words: " ".join([plain[i % 4], words[i % 3], plain[i // 4 % 4], words[i // 3 % 3], plain[i // 16 % 4]])
    rows = [(i, text(i, bad if i % 2 else good), i % 2) for i in range(800)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = toxicity(labelled.where("doc_id >= 600"), fit_toxicity(labelled.where("doc_id < 600"))).collect()
    assert min(r["score"] for r in scores if r["doc_id"] % 2) > max(r["score"] for r in scores if r["doc_id"] % 2 == 0)


def test_ratios_equal_a_plain_loop():
    """Runs of five symbols and their counts, made up for the test."""
    rng = np.random.default_rng(4)
    runs = np.unique(rng.integers(0, 1 << 25, 300) & 0b00111_00011_00111_00011_00111)
    counts = [rng.integers(0, 5, len(runs)), rng.integers(0, 5, len(runs))]
    counts[0] += (counts[0] + counts[1] == 0)
    symbols = [tuple(int(r) >> 5 * i & 31 for i in (4, 3, 2, 1, 0)) for r in runs]
    last = Counter(s[4] for s in symbols)
    base = {x: (last[x] + 1) / (len(symbols) + 32) for x in range(32)}

    def shared(s):  # the last four symbols, by how many kinds of symbol they follow
        same = [t for t in symbols if t[1:4] == s[1:4]]
        own = sum(t[1:] == s[1:] for t in same)
        return (max(own - 0.75, 0) + 0.75 * len({t[4] for t in same}) * base[s[4]]) / len(same)

    def chance(s, n, label):
        own = counts[label]
        once, twice = sum(own == 1), sum(own == 2)
        discount = min(max(once / (once + 2 * twice), 0.1), 0.9)
        same = [int(m) for t, m in zip(symbols, own) if t[:4] == s[:4]]
        rest = discount * sum(m > 0 for m in same) + SHARED_WEIGHT
        return (max(n - discount, 0) + rest * shared(s)) / (sum(same) + SHARED_WEIGHT)

    ratios, _ = _ratios(runs, counts)
    want = [math.log(chance(s, b, 1) / chance(s, a, 0)) for s, a, b in zip(symbols, *counts)]
    assert ratios == pytest.approx(want)
