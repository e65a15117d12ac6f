"""Leaked test items: planted ones are found, others are not."""

from __future__ import annotations

import os
import random

import pytest

from epiframe.llm.contamination import ItemIndex, LeakRules, _pairs, find_leaks
from epiframe.llm.words import slices

ITEMS = "item_id long, text string"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(n))


def found(leaks) -> set:
    return {(r["doc_id"], leak["item"]) for r in leaks.collect() for leak in r["leaks"]}


def test_planted_items(spark, make):
    items = [(i, f"Which {words(i, 12)}? {words(100 + i, 8)}.") for i in range(40)]
    clean = [words(1000 + i, 400) for i in range(20)]
    inside = [f"{words(2000 + i, 150 + 7 * i)}\n{text.upper()}\n{words(3000 + i, 90)}" for i, text in items]
    question_only = [f"{words(4000 + i, 50)} {text.split('?')[0]}? {words(5000 + i, 50)}" for i, text in items]
    docs = make([*inside, *clean, *question_only])
    table = spark.createDataFrame([*items, *items, (77, None), (78, ""), (79, "word")], ITEMS)
    for size in (1 << 25, 2000):  # one block of items, and several
        assert found(find_leaks(docs, table, rules=LeakRules(index_bytes=size))) == {(i + 1, i) for i in range(40)}


def test_scores_do_not_depend_on_the_number_of_blocks(spark, make):
    # items share words, some are far longer, and passages hold only part of them
    items = [(i, f"Which {words(i % 5, 6)} {words(i, 5 + 20 * (i % 3))}? {words(100 + i % 7, 3)} {words(200 + i, 5)}.") for i in range(60)]
    docs = make([f"{words(900 + i, 60)} {text[: len(text) - 9 * (i % 4)]} {words(800 + i, 60)}" for i, text in items])
    table = spark.createDataFrame([*items, (99, "word")], ITEMS)

    def scores(size: int) -> dict:
        rows = find_leaks(docs, table, rules=LeakRules(index_bytes=size)).collect()
        return {(r["doc_id"], x["item"]): x["score"] for r in rows for x in r["leaks"]}

    one, many = scores(1 << 25), scores(3000)
    # every fourth text lacks more than half of the answer
    assert set(one) == {(i + 1, i) for i in range(60) if i % 4 < 3}
    assert one == pytest.approx(many)


def test_items_without_spaces_or_of_one_word(spark, make):
    pick = random.Random(5)
    signs = lambda n: "".join(chr(pick.randrange(0x4E00, 0x5200)) for _ in range(n))
    items = [(i, f"{signs(14)}\uff1f{signs(8)}\u3002") for i in range(10)] + [(50, "Zyzzyva")]
    docs = make([f"{signs(200)}\uff0c{text}{signs(90)}" for _, text in items[:10]] + [signs(300), "here a zyzzyva, there none", "no zyzzyvas"])
    assert found(find_leaks(docs, spark.createDataFrame(items, ITEMS))) == {(i + 1, i) for i in range(10)} | {(12, 50)}


def test_search_equals_scoring_every_item():
    texts = [f"{words(i % 7, 6)} {words(i, 6)}? {words(i % 5, 4)} {words(50 + i, 4)}" for i in range(300)]
    index = ItemIndex(list(range(300)), texts, LeakRules(min_score=0.2))
    import numpy as np
    import pyarrow as pa

    for text in [*texts[:40], " ".join(texts[3:9]), words(3, 6)]:
        code = next(_pairs(t)[0] for t in slices(pa.array([text])))
        terms = np.flatnonzero(np.isin(index.terms, code))
        scores = np.zeros(300)
        for t in terms:
            part = slice(index.begin[t], index.begin[t + 1])
            np.add.at(scores, index.items[part], index.weight[part])
        want = {i: s for i, s in enumerate(scores) if s >= 0.2 - 1e-9}
        assert dict(index.search(terms)) == pytest.approx(want)


def test_generated_documents(spark, documents, sf001):
    items = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    plain = lambda s: " ".join("".join(c if c.isalnum() else " " for c in s.lower()).split())
    whole = {r["item_id"]: plain(r["text"]) for r in items.collect() if r["text"]}
    exact = {(r["doc_id"], i) for r in documents.collect() for i, t in whole.items() if len(t.split()) > 5 and t in plain(r["text"] or "")}
    got = found(find_leaks(documents, items))
    assert exact and exact <= got


def test_odd_rows(spark, odd, empty, clashing):
    items = spark.createDataFrame([(1, "same row twice"), (None, "a row without an id that has words")], ITEMS)
    rows = find_leaks(clashing(odd, "leaks", "item"), items).collect()
    assert len(rows) == odd.count()
    assert {(r["doc_id"], x["item"]) for r in rows for x in r["leaks"]} == {(4, 1), (None, None)}
    assert find_leaks(empty, items).collect() == []
    assert all(r["leaks"] == [] for r in find_leaks(odd, items.limit(0)).collect())
