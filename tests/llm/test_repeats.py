"""Repeated passages against a table of all 100-byte strings."""

from __future__ import annotations

import random

import pytest

from epiframe.llm import repeats
from epiframe.llm.repeats import remove_repeats


def plain_removal(texts: dict) -> dict:
    """By id: bytes, removed bytes, removed runs and what is left."""
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        runs = sum(1 for j, g in enumerate(gone) if g and (j == 0 or not gone[j - 1]))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def listed(found) -> dict:
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in found.collect()}


def test_generated_documents(documents, texts):
    got, want = listed(remove_repeats(documents)), plain_removal(texts)
    assert {i for i in want if got[i] != want[i]} == set()
    assert sum(x[1] for x in got.values())


def hard_texts() -> list:
    pick = random.Random(5)
    line = lambda n: "".join(pick.choices("abcdefghij é", k=n))
    shared, frame = line(500), line(60)
    texts = ["a" * 5000, "ab" * 700, "a" * 99, "a" * 100, shared[:99], shared[:100], shared, None, "", "\U0001f600" * 80]
    texts += [line(pick.randrange(200)) + shared[(a := pick.randrange(300)) : a + pick.randrange(90, 200)] + line(pick.randrange(50)) for _ in range(60)]
    return texts + [frame + f"{i % 40:03d}" + frame for i in range(120)] + [shared + line(10)] * 3


@pytest.mark.parametrize("pieces", [4096, 16])
def test_overlaps_copies_and_frequent_frames(make, monkeypatch, pieces):
    # with few pieces to an index, frequent grams take the way by single windows
    monkeypatch.setattr(repeats, "INDEX_PIECES", pieces)
    texts = hard_texts()
    got, want = listed(remove_repeats(make(texts))), plain_removal(dict(enumerate(texts, 1)))
    assert {i for i in want if got[i] != want[i]} == set()


def test_odd_rows(odd, empty, clashing):
    rows = remove_repeats(clashing(odd, "gram", "doc", "n_bytes")).collect()
    assert len(rows) == odd.count() and all(r["gram"] == "own" for r in rows)
    assert {r["doc_id"]: r["n_bytes"] for r in rows}[5] == 1_000_000
    assert remove_repeats(empty).collect() == []
