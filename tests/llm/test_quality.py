"""Quality rules: counts against plain loops, and the verdict on ordinary and strange texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from epiframe.llm.quality import language_references, quality

WORDS = r"[^\x20\x09-\x0D]+"


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORDS, text)
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if re.search(WORDS, line):
            again += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    inside = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(5)}
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside), n < 10 or 100 * len(inside) > 20 * n


def test_counts(documents, odd, make, clashing):
    hard = ["a b c d e a b c d e", "x\nx\n\n\nx\r\nx\r", "   éé #|<>", "b\x0bc\x0cd", "last line\nlast line", "\n", "a b c d e f" * 3]
    for docs in (documents, clashing(odd, "n_words", "place"), make(hard)):
        rows = quality(docs).collect()
        assert len(rows) == docs.count()
        for r in rows:
            got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
            assert got == plain_counts(r["text"]), (r["text"] or "")[:200]
            assert not (r["kept"] and r["base_failed"])


def test_strange_texts_go_and_ordinary_ones_stay(documents, make):
    pick = random.Random(2)
    common = "the of and to in is that for it was on as with be by this are at from an".split()
    word = lambda: pick.choice(common) if pick.random() < 0.35 else "".join(pick.choices("aeioulnrstdh", k=pick.randrange(3, 9)))
    ordinary = [" ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(12)) for _ in range(10)]
    strange = [" ".join("".join(pick.choices("#$%&=+{}[]0123456789XQZ", k=7)) for _ in range(120)) for _ in range(10)]
    rows = quality(make(ordinary + strange), language_references(documents)).collect()
    assert {r["doc_id"] for r in rows if r["kept"]} == set(range(1, 11))


def test_other_scripts_stay(documents, make):
    pick = random.Random(3)
    text = lambda letters: " ".join("".join(pick.choices(letters, k=pick.randrange(2, 9))) for _ in range(150)) + "."
    foreign = make([text("абвгдежзиклмнопрст") for _ in range(5)] + [text("αβγδεζηθικλμνξοπρσ") for _ in range(5)])
    foreign = foreign.withColumn("lang", F.when(F.col("doc_id") <= 5, "ru").otherwise("el"))
    both = documents.select("text", "lang").unionByName(foreign.select("text", "lang"))
    rows = quality(foreign, language_references(both)).collect()
    assert len(rows) == 10 and all(r["kept"] and r["class_distance"] < 0.1 and r["word_distance"] is None for r in rows)
    assert all(r["kept"] for r in quality(foreign.withColumn("lang", F.lit(None).cast("string")), language_references(both)).collect())


def test_no_references(empty, make):
    assert quality(empty).collect() == []
    text = " ".join(f"word{i}" for i in range(300))
    row = quality(make([text]), language_references(empty)).first()
    assert row["kept"] and row["word_distance"] is None
