"""Packing documents into training sequences of bounded length.

The token streams of the documents follow one another in stored order, each
closed by an end mark, and are cut into sequences. A sequence is padded to the
full length unless its own length is a power of two. Cuts fall where documents
or sentences end; where a sentence is longer than ``LONG_SENTENCE`` tokens, they
may also fall inside it. Among all choices of cuts the one with the least padding plus
penalties for cut documents is taken, by dynamic programming over the places
where a cut may fall:

    cost(b) = min over a of cost(a) + penalty(a) + padding(b - a)

For padded sequences the padding is ``length - (b - a)``, so the best ``a`` is
the least ``cost(a) + penalty(a) + a`` within reach, which a monotone queue
holds ready. Sequences of a power of two are looked up one by one.

Every partition is packed by itself in blocks of bounded size, and the last
sequence of a block is reopened with the next one. So no data is shuffled, a
lost task repeats its own partition alone, and only the end of a partition may
cost padding that a longer stream would not have.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections import deque
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from epiframe.sources.tables import read_table

BLOCK_TOKENS = 1 << 18
LONG_SENTENCE = 128
SHORTEST_POWER = 5
CUT_DOCUMENT, CUT_SENTENCE = 4, 48  # penalties, in tokens of padding

# Words without white space whose pieces the pattern below finds as the
# vocabulary's own one does: printable ASCII and the letters of Latin-1.
_PLAIN = re.compile("[!-~À-ÿ]*").fullmatch
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+").findall
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
KEPT_WORDS, KEPT_CHARS = 1_000_000, 48


def _latin_letters() -> dict[int, str]:
    """How the vocabulary writes Latin-1 letters: a printable letter for each UTF-8 byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    letter = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return {c: "".join(letter[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of texts under a lower-casing vocabulary of words and word parts.

    Such a vocabulary drops white space and never joins what it parts, so the
    ids of a text are those of its words in turn. As a mapping it gives the
    ids of a word as little-endian 32-bit numbers, and keeps those of the
    short words met so far.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        steps = [s.get("type") for s in (made.get("normalizer") or {}).get("normalizers", [])]
        splits = [s.get("pattern", {}).get("Regex") for s in (made.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        extra = made.get("added_tokens") or []
        if steps != ["NFC", "Replace", "Lowercase"] or splits[:1] != [_SPLIT] or made["model"].get("dropout"):
            raise ValueError(f"{path} is not a lower-casing vocabulary of words")
        if any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in extra):
            raise ValueError(f"{path} has added tokens that take in white space")
        self._special = re.compile("|".join(re.escape(t["content"]) for t in extra) or r"(?!)").search
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._merge = self._library.model.tokenize
        self._letters = _latin_letters()
        self._pieces: dict[str, bytes] = {}
        end = made["model"].get("end_of_word_suffix") or ""
        closing = re.compile(rf"""[.!?]+["')\]]*{re.escape(end)}""").fullmatch
        vocabulary = self._library.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # by id: does it close a sentence?
        self.closes[[i for token, i in vocabulary.items() if closing(token)]] = True

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            ids = _packed([t.id for t in self._merge(piece if piece.isascii() else piece.translate(self._letters))])
            if len(self._pieces) >= KEPT_WORDS:
                self._pieces.clear()
            self._pieces[piece] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(word) <= KEPT_CHARS and _PLAIN(word) and not self._special(word):
            ids = b"".join(map(self._piece, _PIECES(word.lower())))
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
            return ids
        return _packed(self._library.encode(word, add_special_tokens=False).ids)

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def best_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """Where to cut a stream of ``places[-1]`` tokens that starts at 0.

    A cut may fall at each of ``places`` (rising, no gap above ``length``) at
    the price of its penalty. Returns the ends of the sequences.
    """
    far = 1 << 60
    cost, came = [far] * (places[-1] + 1), dict.fromkeys(places, 0)
    cost[0] = 0  # with the penalty for cutting there
    powers = [1 << k for k in range(SHORTEST_POWER, length.bit_length()) if 1 << k < length]
    queue = deque([(0, 0)])
    for place, penalty in zip(places, penalties):
        while queue[0][1] < place - length:
            queue.popleft()
        least, start = queue[0]
        least += length - place
        for power in powers:
            if power > place:
                break
            if cost[place - power] < least:
                least, start = cost[place - power], place - power
        came[place] = start
        cost[place] = least = least + penalty
        least += place
        while queue and queue[-1][0] >= least:
            queue.pop()
        queue.append((least, place))
    ends = [places[-1]]
    while came[ends[-1]]:
        ends.append(came[ends[-1]])
    return ends[::-1]


def _places(tokens: np.ndarray, ends: np.ndarray, closes: np.ndarray) -> tuple[list[int], list[int]]:
    """Where cuts may fall, and their penalties. ``ends`` are the ends of documents."""
    closing = closes[tokens]
    closing[:-1] &= ~closing[1:]  # after the last one of a row
    places = np.union1d(np.flatnonzero(closing) + 1, ends)
    gaps = np.diff(places, prepend=0)
    long = np.flatnonzero(gaps > LONG_SENTENCE)
    inside = [np.arange(places[i] - gaps[i] + LONG_SENTENCE, places[i], LONG_SENTENCE) for i in long]
    every = np.union1d(places, np.concatenate(inside)) if inside else places
    penalties = np.full(len(every), CUT_SENTENCE + CUT_DOCUMENT)
    penalties[np.searchsorted(every, places)] = CUT_DOCUMENT
    penalties[np.searchsorted(every, ends)] = 0
    return every.tolist(), penalties.tolist()


def packed_pieces(streams: Iterable[tuple[object, bytes]], closes: np.ndarray, length: int, first_sequence: int = 0) -> Iterator[list[tuple]]:
    """Pack ``(document, ids)`` in turn; yields blocks of pieces.

    A piece is ``(document, start, length, ids_crc32, doc_tokens, sequence, offset)``.
    """
    sequence = first_sequence
    waiting: list[tuple] = []  # document, tokens before, tokens of the document, ids

    def pack(last: bool) -> list[tuple]:
        nonlocal sequence, waiting
        data = b"".join(part[3] for part in waiting)
        ends = np.cumsum([len(part[3]) // 4 for part in waiting])
        cuts = best_cuts(*_places(np.frombuffer(data, "<u4"), ends, closes), length)
        if not last:
            cuts.pop()
        pieces, rest, at, cut, begun = [], [], 0, 0, 0
        for (document, before, total, ids), end in zip(waiting, ends.tolist()):
            begin = at
            while at < end and cut < len(cuts):
                to = min(end, cuts[cut])
                pieces.append((document, before + at - begin, to - at, crc32(data[4 * at : 4 * to]), total, sequence, at - begun))
                at = to
                if at == cuts[cut]:
                    cut, begun, sequence = cut + 1, at, sequence + 1
            if at < end:
                rest.append((document, before + at - begin, total, ids[4 * (at - begin) :]))
                at = end
        waiting = rest
        return pieces

    held = 0
    for document, ids in streams:
        total = len(ids) // 4
        for start in range(0, total, BLOCK_TOKENS):
            part = ids[4 * start : 4 * (start + BLOCK_TOKENS)]
            waiting.append((document, start, total, part))
            held += len(part) // 4
            if held >= BLOCK_TOKENS:
                yield pack(last=False)
                held = sum(len(part[3]) // 4 for part in waiting)
    if waiting:
        yield pack(last=True)


_vocabularies: dict[str, WordIds] = {}


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    ``vocabulary`` is the path of a tokenizer's JSON file that every executor
    can read. Returns a row per piece: ``id_col``, ``start`` and ``length`` (where in its document
    it starts and how long it is, in tokens), ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``doc_tokens`` (of its document, with the
    end mark), ``sequence_id`` and ``offset`` (where it lies).

    A NULL or empty text is its end mark alone. Repeated rows and rows without
    an id are packed like others. Other columns are ignored. An empty table
    gives no pieces.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabularies.get(vocabulary) or _vocabularies.setdefault(vocabulary, WordIds(vocabulary))
        end, id_type = _packed([end_id]), pa.null()

        def streams() -> Iterator[tuple[object, bytes]]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                for document, text in zip(batch.column(0), batch.column(1)):
                    yield document.as_py(), words.ids(text.as_py()) + end

        for pieces in packed_pieces(streams(), words.closes, length, TaskContext.get().partitionId() << 33):
            columns = list(zip(*pieces)) or [()] * len(names)
            arrays = [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])]
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = f"`{id_col}` {kind}, " + ", ".join(f"{name} long" for name in names[1:])
    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` in sequences of 2,048 tokens under the 49k vocabulary of words."""
    return pack_documents(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
