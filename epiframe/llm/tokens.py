"""Token counts under a byte-level pair-merging vocabulary.

A text is split into pieces by the vocabulary's pattern. The symbols of a
piece form a linked list, its adjacent pairs a heap ordered by merge rank.
The lowest pair is merged again and again; the count is the number of
symbols at the start less the number of merges, and no token id is made.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.sources.tables import read_table

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same pattern for texts below U+0250, where the classes are short lists.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
KEPT_PIECES = 1_500_000
KEPT_PIECE_CHARS = 64


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class MergeCounter(dict):
    """Counts tokens by a vocabulary's merges and special strings.

    As a mapping it gives the token count of a piece, and keeps the counts
    of the short pieces met so far.
    """

    def __init__(self, merges: list[tuple[str, str]], special: list[str]):
        super().__init__()
        names: dict[str, int] = {}
        number = lambda s: names.setdefault(s, len(names))
        self._bytes = [number(letter) for _, letter in sorted(_byte_letters().items())]
        pairs = [(number(a), number(b), number(a + b)) for a, b in merges]
        self._made = [made for *_, made in pairs]
        self._follow: list[dict[int, int]] = [{} for _ in range(len(names) + 1)]  # rank by first and second symbol
        for rank, (a, b, _) in reversed(list(enumerate(pairs))):
            self._follow[a][b] = rank
        self._any, self._latin = regex.compile(PIECES).findall, re.compile(LATIN_PIECES).findall
        self._beyond = re.compile("[^\0-ɏ]").search
        longest = sorted(filter(None, special), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, longest))) if longest else None

    def merged(self, piece: str) -> int:
        """Token count of one piece by merging."""
        made, follow = self._made, self._follow
        symbols = list(map(self._bytes.__getitem__, piece.encode("utf-8", "replace")))
        n = count = len(symbols)
        symbols.append(-1)  # follows the last symbol and nothing merges with it
        heap = [rank << 32 | i for i in range(n) if (rank := follow[symbols[i]].get(symbols[i + 1])) is not None]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while heap:
            least = heappop(heap)
            rank, i = least >> 32, least & 0xFFFFFFFF
            j = after[i]
            if follow[symbols[i]].get(symbols[j]) != rank:
                continue  # one of the two has been merged since
            symbols[i] = symbol = made[rank]
            symbols[j] = -1
            count -= 1
            after[i] = k = after[j]
            before[k] = i
            if (rank := follow[symbol].get(symbols[k])) is not None:
                heappush(heap, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := follow[symbols[h]].get(symbol)) is not None:
                heappush(heap, rank << 32 | h)
        return count

    def __missing__(self, piece: str) -> int:
        count = self.merged(piece)
        if len(piece) <= KEPT_PIECE_CHARS:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = count
        return count

    def count(self, text: str | None) -> int:
        """Token count of a text; special strings in it are one token each."""
        if not text:
            return 0
        parts = self._special.split(text) if self._special else [text]
        pieces = self._any if self._beyond(text) else self._latin
        return len(parts) - 1 + sum(sum(map(self.__getitem__, pieces(part))) for part in parts)


def read_vocabulary(path: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Merges in rank order and special strings of a tokenizer's JSON file.

    Raises ValueError for other kinds of tokenizer, whose counts would
    differ.
    """
    with open(path, encoding="utf-8") as f:
        made = json.load(f)
    model, split = made["model"], made.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    extra = made.get("added_tokens") or []
    if model.get("type", "BPE") != "BPE" or made.get("normalizer") or not plain or model.get("ignore_merges"):
        raise ValueError(f"{path} is not a plain byte-level pair-merging vocabulary")
    if any(t.get(k) for t in extra for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} has added tokens that take in their surroundings")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return merges, [t["content"] for t in extra]


_counters: dict[str, MergeCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text.

    ``vocabulary`` is the path of a tokenizer's JSON file; it is read once
    here and sent to the executors, its size being fixed. Returns
    ``(id_col, n_bytes, n_tokens, over_limit)``, a row for each input row.
    A NULL or empty text has 0 of both. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(vocabulary) or _counters.setdefault(vocabulary, MergeCounter(*shared.value))
        for batch in batches:
            tokens = [counter.count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    counted = docs.select(id_col, size.alias("n_bytes"), F.col(text_col).alias("text")).mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each of ``documents`` under the 50k byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, sf_dir, "documents"), path)
