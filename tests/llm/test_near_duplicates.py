"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import re

import pytest

from epiframe.llm.near_duplicates import NearDuplicates, near_duplicates


def shingles(text: str | None, k: int) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, min(len(words), 1))))


def plain_groups(texts: dict, k: int, percent: int) -> dict:
    """``(set size, smallest id reached)`` by id, from all pairs of different sets."""
    sets = {i: shingles(t, k) for i, t in texts.items()}
    first: dict = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    parent = {i: first[s] if s else i for i, s in sets.items()}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    different = [(s, i) for s, i in first.items() if s]
    for n, (a, i) in enumerate(different):
        for b, j in different[:n]:
            if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def listed(found) -> dict:
    rows = found.collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows if r["doc_id"] is not None)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("k, percent", [(3, 85), (5, 80)])
def test_generated_documents(documents, texts, k, percent):
    assert listed(near_duplicates(documents, spec=NearDuplicates(k, percent))) == plain_groups(texts, k, percent)


def test_chains_and_large_groups_cut_into_blocks(make):
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[i : i + 120]) for i in range(0, 200, 4)]  # neighbours are alike, ends are not
    copies = [" ".join([*words[200:320], f"end{i}"]) for i in range(60)]
    all_texts = [*chain, *copies, *copies, "one", "One", "one two", "", None, "   "]
    want = plain_groups(dict(enumerate(all_texts, 1)), 5, 80)
    for block in (1_000_000, 600):
        assert listed(near_duplicates(make(all_texts), spec=NearDuplicates(block_shingles=block))) == want


def test_thousands_of_short_texts(spark):
    texts = {i: f"a{i // 2} b{i // 2} c{i // 2} d{i // 2}" + " e" * (i % 2) for i in range(1, 5001)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    spec = NearDuplicates(shingle_words=1, percent=80)
    assert listed(near_duplicates(docs, spec=spec)) == {i: (4 + i % 2, max(i - i % 2, 1)) for i in texts}


def test_odd_rows(odd, empty, clashing):
    rows = near_duplicates(clashing(odd, "kept", "key", "node")).collect()
    assert len(rows) == odd.count() and all(r["kept"] for r in rows)
    assert near_duplicates(empty).collect() == []
