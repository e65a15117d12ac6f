"""Token counts against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epiframe.llm.tokens import MergeCounter, count_tokens, read_vocabulary


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def counter(path):
    return MergeCounter(*read_vocabulary(path))


def test_generated_and_odd_texts(documents, odd, texts, path, library, clashing):
    rows = count_tokens(clashing(documents, "n_tokens", "n_bytes"), path).collect() + count_tokens(odd, path).collect()
    own = texts | {}
    assert len(rows) == len(texts) + odd.count()
    for r in rows[: len(texts)]:
        text = own[r["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 512)
    by_text = sorted((len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for t in (x["text"] or "" for x in odd.collect()))
    assert sorted((r["n_bytes"], r["n_tokens"]) for r in rows[len(texts) :]) == by_text


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(), st.sampled_from(["<|endoftext|>", "  ", "'ll", "\r\n", " the", " ", "́", "1½"]))).map("".join))
def test_any_text(counter, library, text):
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
