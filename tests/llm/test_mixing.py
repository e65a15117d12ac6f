"""Mixing: budgets against a plain water-filling loop, and what is taken of each source."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from epiframe.llm.mixing import mix_sources


def plain_targets(sizes: dict, weights=(1, 2, 3), epochs: int = 3) -> dict:
    """Share all words by weight; sources above their limit stay at it and the rest is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > epochs * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: float(epochs * sizes[s]) for s in full}
        free, left = free - full, left - sum(epochs * sizes[s] for s in full)
    return target


def check(rows, texts_by_id):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts_by_id[r["doc_id"]] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    want = plain_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
    for source, target in want.items():
        assert abs(taken[source] - target) <= 1


def test_generated_documents(documents, texts):
    first = mix_sources(documents).collect()
    assert len(first) == len(texts)
    check(first, texts)
    again = mix_sources(documents.repartition(5)).collect()
    assert {r["doc_id"]: r["taken"] for r in first} == {r["doc_id"]: r["taken"] for r in again}


def test_small_sources_are_filled_and_others_share_the_rest(spark):
    sizes = {"a": 500, "b": 3, "c": 10, None: 40, "": 0}
    rows = [(i * 1000 + j, "w " * 1, s) for i, (s, n) in enumerate(sizes.items()) for j in range(n)]
    rows.append((9_999_999, None, ""))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    check(got, {r[0]: r[1] for r in rows})


def test_odd_rows(odd, empty, clashing):
    got = mix_sources(clashing(odd, "size", "taken", "weight", "_extra")).collect()
    assert len(got) == odd.count()
    assert all(r["weight"] == "own" and r["taken"] is not None for r in got)
    assert mix_sources(empty).collect() == []


def test_own_weights(spark, make):
    docs = make(["one two three"] * 30, "a").union(make(["one two three"] * 30, "b"))
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    taken = mix_sources(docs, weights).groupBy("source").sum("taken").collect()
    assert dict(map(tuple, taken)) == {"a": 90, "b": 0}
