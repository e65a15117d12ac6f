"""Spelling groups against a plain search over all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

from epiframe.llm.spellings import near_words, spelling_groups

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def is_near(a: str, b: str) -> bool:
    """Does one inserted, deleted or replaced letter part the words?"""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_groups(counts: dict[str, int], ratio: int = 5):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_generated_documents(documents, texts):
    counts = Counter(w for t in texts.values() for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    frequent = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 25}
    got = set(map(tuple, spelling_groups(documents, least=25).collect()))
    assert got == plain_groups(frequent) and len(frequent) > 400


def test_doubled_letters_ties_and_chains(make):
    """Words made up for the test: runs of one letter, equal counts, and forms that have forms."""
    counts = {"aaaaaa": 5, "aaaaaaa": 30, "aaaaaaaa": 200, "aaabaaa": 5, "letter": 130, "leter": 900, "lettter": 5, "lettres": 26,
              "lettre": 26, "lettra": 5, "lettro": 5, "élevée": 40, "éleveé": 7, "elevée": 8, "Élevée": 5}
    docs = make([" ".join([w] * n) for w, n in counts.items()])
    got = {r.word: r for r in spelling_groups(docs).collect()}
    frequent = {w: n for w, n in counts.items() if len(w) >= 6}
    assert set(map(tuple, got.values())) == plain_groups(frequent)
    assert got["aaaaaa"].root == "aaaaaaaa" and got["aaaaaa"].form == "aaaaaaa" and got["lettra"].form == "lettre"


def test_words_of_any_script(spark):
    counts = {"приветы": 50, "привет": 5, "приветик": 5, "\U0001f600abcde": 5, "\U0001f601abcde": 25, "$abcdef": 5, "abcdef$": 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {(r.word, r.n_near, r.form) for r in near_words(words).collect()}
    assert got == {(w, near, form) for w, form, _, _, near, _ in plain_groups(counts)}


def test_odd_rows(odd, empty, clashing):
    rows = spelling_groups(clashing(odd, "word", "n", "root"), shortest=4, least=2).collect()
    counts = {"same": 2, "twice": 2, "word": 200_000}
    assert set(map(tuple, rows)) == {(w, None, w, n, 0, None) for w, n in counts.items()}
    assert spelling_groups(empty).collect() == []
