"""Packing: ids against the tokenizers library, cuts against a plain search, pieces put together again."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from epiframe.llm import packing
from epiframe.llm.packing import WordIds, best_cuts, pack_documents, packed_pieces


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    return lambda text: [*library.encode(text or "", add_special_tokens=False).ids, 1]


def check(rows, ids, length=2048):
    """Every id lies in one piece and every sequence is gapless; returns the share of padding."""
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append(r)
    padding = 0
    for pieces in sequences.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at and size > 0
            at += size
        assert at <= length
        padding += 0 if at & (at - 1) == 0 else length - at
    assert documents.keys() == ids.keys()
    for document, pieces in documents.items():
        at, own = 0, np.array(ids[document], "<u4")
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(own))
            assert r.ids_crc32 == crc32(own[at : at + r.length].tobytes())
            at += r.length
        assert at == len(own)
    return padding / sum(map(len, ids.values()))


def test_generated_documents(documents, texts, vocabulary, ids_of):
    ids = {d: ids_of(t) for d, t in texts.items()}
    assert check(pack_documents(documents, vocabulary).collect(), ids) < 0.02


def test_odd_words_have_the_ids_of_the_library(vocabulary, ids_of):
    words = WordIds(vocabulary)
    for text in ["a\tb  c\x1cd don't ABC'S É×÷ß '", "<|endoftext|>x <|ENDOFTEXT|> a<|startoftext|>", "中文。 Σας ΑΣ é ́x",
                 "\r\n\x85\xa0x  y", "x" * 100, "ÀÉ'LL 12³ ½ I'm", "\U0001f600\U0001f600 ok", "don 't", "'s's"]:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == ids_of(text)[:-1], text


def test_cuts_cost_the_least():
    rng = random.Random(3)
    for _ in range(60):
        length = 128
        places = sorted({rng.randrange(1, 900) for _ in range(rng.choice([30, 200]))} | set(range(100, 1000, 100)))
        penalties = [rng.choice([0, 4, 50]) for _ in places]
        padding = lambda n: 0 if n & (n - 1) == 0 and n >= 32 else length - n
        least = {0: 0}
        for place, penalty in zip(places, penalties):
            least[place] = penalty + min(least[a] + padding(place - a) for a in least if place - a <= length)
        cuts, price = best_cuts(places, penalties, length), dict(zip(places, penalties))
        assert sum(padding(b - a) + price[b] for a, b in zip([0, *cuts], cuts)) == least[places[-1]]


def test_blocks_are_joined(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 500)
    rng = random.Random(5)
    streams = [(i, np.arange(rng.choice([1, 7, 90, 3000]), dtype="<u4").tobytes()) for i in range(60)]
    closes = np.zeros(3000, bool)
    closes[::11] = True
    blocks = list(packed_pieces(streams, closes, 128))
    assert len(blocks) > 5
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    rows = [type("Piece", (), dict(zip(names, p))) for block in blocks for p in block]
    assert check(rows, {d: np.frombuffer(b, "<u4") for d, b in streams}, 128) < 0.1


def test_odd_rows(odd, empty, clashing, vocabulary, ids_of):
    rows = pack_documents(clashing(odd, "start", "length", "sequence_id"), vocabulary).collect()
    tokens = defaultdict(int)
    for r in rows:
        tokens[r.doc_id] += r.length
    assert tokens[1] == tokens[2] == tokens[3] == 1
    assert tokens[4] == 2 * len(ids_of("same row twice"))
    assert tokens[5] == 200_001 and tokens[None] == len(ids_of("a row without an id that has words"))
    assert pack_documents(empty, vocabulary).collect() == []


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
