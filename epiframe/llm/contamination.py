"""Test items that leaked into training documents.

The test items form an inverted index with BM25 weights. Its terms are pairs
of neighbouring words, which tell texts apart better than single words; only an
item of one word has that word as its term. In scripts without spaces every
character counts as a word. Every
passage of every document is a query; block-max WAND finds all items above the
threshold without scoring the rest. A hit counts as a leak if the passage holds
enough of both the item's question and its answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StructField, StructType

from epiframe.llm.storage import stored
from epiframe.llm.words import Texts, mix, slices, span_hashes
from epiframe.sources.tables import read_table

POSTINGS = 64  # postings under one block maximum
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Characters of scripts without spaces, and punctuation beyond ASCII.
_UNSPACED = (
    (0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FA), (0x30FC, 0x30FF), (0x31F0, 0x31FF),
    (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF),
)
_MARKS = (
    (0x2000, 0x200A), (0x2010, 0x2029), (0x202F, 0x205F), (0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0x30FB, 0x30FB),
    (0xFE30, 0xFE4F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65),
)


@dataclass(frozen=True)
class LeakRules:
    """Parameters: the least BM25 score as a share of the item's score against
    itself, the least share of question and of answer that a passage holds,
    BM25's own two, and the bytes of test items indexed at a time."""

    min_score: float = 0.5
    min_overlap: float = 0.5
    k1: float = 1.2
    b: float = 0.75
    index_bytes: int = 1 << 25


def _within(points: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    return np.logical_or.reduce([(points >= low) & (points <= high) for low, high in ranges])


def _cut_characters(data: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Clear ``letter`` at punctuation beyond ASCII; returns where characters that are words begin and end."""
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return lead
    size = np.where(data[lead] >= 0xF0, 4, 3)
    lead, size = lead[lead + size <= len(data)], size[lead + size <= len(data)]
    tail = lambda i: data[lead + i].astype(np.int64) & 63
    points = np.where(size == 3, (data[lead].astype(np.int64) & 15) << 12 | tail(1) << 6 | tail(2), (data[lead].astype(np.int64) & 7) << 18 | tail(1) << 12)
    marks = _within(points, _MARKS)
    for i in range(3):
        letter[lead[marks] + i] = False
    alone = _within(points, _UNSPACED)
    return np.concatenate((lead[alone], (lead + size)[alone]))


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words, their texts, and their places in those.

    Words are runs of letters and digits without case, so marks do not matter,
    and single characters in scripts without spaces.
    """
    letter = _LETTER[texts.data]
    characters = _cut_characters(texts.data, letter)
    edge = np.diff(letter.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cuts = np.concatenate((texts.offsets[1:-1], characters))
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(letter))])
    cuts = cuts[letter[cuts] & letter[cuts - 1]]
    starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    words = span_hashes(texts.data, starts, ends, True)
    first = np.searchsorted(starts, texts.offsets)
    doc = np.repeat(np.arange(texts.rows), np.diff(first))
    return words, doc, np.arange(len(words)) - first[:-1][doc]


def _pairs(texts: Texts, single: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of neighbouring words, their texts, and their places in those.

    The words in ``single`` have codes of their own besides; without it, the
    only word of a text has.
    """
    words, doc, place = _words(texts)
    same = np.flatnonzero(doc[1:] == doc[:-1])
    code = mix(words[same] * _PAIR + words[same + 1])
    own = mix(words ^ _PAIR)
    alone = np.flatnonzero(np.bincount(doc, minlength=texts.rows)[doc] == 1 if single is None else np.isin(own, single))
    if not len(alone):
        return code, doc[same], place[same]
    at = np.concatenate((same, alone))
    order = np.argsort(at, kind="stable")
    return np.concatenate((code, own[alone]))[order], doc[at][order], place[at][order]


@dataclass(frozen=True)
class Collection:
    """What term weights need to know of all test items: how many there are,
    their mean and greatest number of terms, and how many hold each of ``terms`` (sorted)."""

    items: int
    mean_length: float
    longest: int
    terms: np.ndarray
    holders: np.ndarray


class ItemIndex:
    """Postings ``(item, weight)`` of each term, with the greatest weight of each block.

    The index may hold a part of a larger ``collection``; weights are those within the whole.
    """

    def __init__(self, ids: list, texts: list[str], rules: LeakRules, collection: Collection | None = None):
        self.ids, self.rules = ids, rules
        codes, owner, place, single, alone = [], [], [], [], []
        for part in slices(pa.array(texts, pa.string())):
            c, d, p = _pairs(part)
            codes.append(c)
            owner.append(d + part.first)
            place.append(p)
            words, d, _ = _words(part)
            only = np.bincount(d, minlength=part.rows)[d] == 1
            single.append(mix(words[only] ^ _PAIR))
            alone.append(d[only] + part.first)
        code, item, at = (np.concatenate(x) for x in (codes, owner, place))
        self.single = np.unique(np.concatenate(single))
        self.one_word = set(np.concatenate(alone).tolist())
        self.terms, term = np.unique(code, return_inverse=True)
        key, n = np.unique(term * len(ids) + item, return_counts=True)
        term_of, self.items = key // len(ids), key % len(ids)
        self.begin = np.searchsorted(term_of, np.arange(len(self.terms) + 1))
        length = np.bincount(item, minlength=len(ids))
        whole = collection or Collection(len(ids), length.mean(), length.max(), self.terms, np.diff(self.begin))
        self.passage = whole.longest + 1  # words of the longest item
        holders = whole.holders[np.searchsorted(whole.terms, self.terms)][term_of]
        norm = rules.k1 * (1 - rules.b + rules.b * length / max(whole.mean_length, 1))
        weight = np.log1p((whole.items - holders + 0.5) / (holders + 0.5)) * n * (rules.k1 + 1) / (n + norm[self.items])
        self.weight = weight / np.bincount(self.items, weight, len(ids))[self.items]
        self.most = np.maximum.reduceat(self.weight, self.begin[:-1]) if len(self.terms) else self.weight
        blocks = -(-np.diff(self.begin) // POSTINGS)
        self.first_block = np.cumsum(blocks) - blocks
        within = np.arange(blocks.sum()) - np.repeat(self.first_block, blocks)
        starts = np.repeat(self.begin[:-1], blocks) + POSTINGS * within
        self.block_most = np.maximum.reduceat(self.weight, starts) if len(starts) else self.weight
        # the terms of each item's question and of its answer
        cut = np.array([self._question_words(t) for t in texts])
        order = np.argsort(item * 2 + (at + 1 >= cut[item]), kind="stable")
        self.part_terms = term[order]
        self.parts = np.searchsorted((item * 2 + (at + 1 >= cut[item]))[order], np.arange(2 * len(ids) + 1))

    @staticmethod
    def _question_words(text: str) -> int:
        """Words up to the last question mark, or half of them if nothing follows one."""
        count = lambda s: sum(max(len(_words(t)[0]), 1) for t in slices(pa.array([s])))
        question, mark, answer = text.replace("\uff1f", "?").rpartition("?")
        return count(question) if mark and count(answer) > 1 else count(text) // 2

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items whose score over the distinct ``terms`` reaches the threshold."""
        need, items, weight = self.rules.min_score - 1e-9, self.items, self.weight
        cursors = [[int(items[self.begin[t]]), int(self.begin[t]), int(self.begin[t + 1]), float(self.most[t]), int(self.begin[t]), int(self.first_block[t])] for t in terms]
        found = []

        def advance(cursor: list, item: int) -> None:
            cursor[1] = bisect_left(items, item, cursor[1], cursor[2])
            cursor[0] = int(items[cursor[1]]) if cursor[1] < cursor[2] else len(self.ids)

        while True:
            cursors = sorted(c for c in cursors if c[1] < c[2])
            bound = 0.0
            for k, cursor in enumerate(cursors):
                bound += cursor[3]
                if bound >= need:
                    break
            else:
                return found
            pivot = cursors[k][0]
            while k + 1 < len(cursors) and cursors[k + 1][0] == pivot:
                k += 1
            bound, after = 0.0, cursors[k + 1][0] if k + 1 < len(cursors) else len(self.ids)
            for _, at, end, _, begin, first in cursors[: k + 1]:
                at = bisect_left(items, pivot, at, end)
                if at < end:
                    block = (at - begin) // POSTINGS
                    high = min(begin + (block + 1) * POSTINGS, end)
                    bound += float(self.block_most[first + block])
                    after = min(after, int(items[high - 1]) + 1)
            if bound < need:
                for cursor in cursors[: k + 1]:
                    advance(cursor, max(after, pivot + 1))
            elif cursors[0][0] == pivot:
                score = sum(float(weight[c[1]]) for c in cursors[: k + 1])
                if score >= need:
                    found.append((pivot, score))
                for cursor in cursors[: k + 1]:
                    advance(cursor, pivot + 1)
            else:
                for cursor in cursors[: k + 1]:
                    advance(cursor, pivot)

    def leaks(self, texts: Texts) -> dict[int, dict[int, tuple[float, float, float]]]:
        """By text and item: score, and shares of question and answer found."""
        code, doc, place = _pairs(texts, self.single)
        if not len(self.terms) or not len(code):
            return {}
        spot = np.minimum(np.searchsorted(self.terms, code), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[spot] == code)
        spot, doc, half = spot[hit], doc[hit], place[hit] // self.passage
        # passages are two halves long and overlap by one, so each item fits into one
        key = doc.astype(np.int64) << 32 | half
        halves, begin = np.unique(key, return_index=True)
        if not len(halves):
            return {}
        ends = np.append(begin[1:], len(key))
        bound = np.add.reduceat(self.most[spot], begin)
        follows = np.append(halves[1:] == halves[:-1] + 1, False)
        both = bound + np.where(follows, np.append(bound[1:], 0), 0)
        found: dict[int, dict[int, tuple[float, float, float]]] = {}
        for i in np.flatnonzero(both >= self.rules.min_score - 1e-9):
            terms = np.unique(spot[begin[i] : ends[i + 1] if follows[i] else ends[i]])
            for item, score in self.search(terms):
                shares = []
                for part in (2 * item, 2 * item + 1):
                    own = self.part_terms[self.parts[part] : self.parts[part + 1]]
                    shares.append(float(np.isin(own, terms).mean()) if len(own) else 1.0)
                if min(shares) >= self.rules.min_overlap:
                    mine = found.setdefault(int(doc[begin[i]]), {})
                    mine[item] = max(mine.get(item, (0.0, 0.0, 0.0)), (min(score, 1.0), *shares))
        return found


def find_leaks(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add ``leaks``, the test items that each document holds.

    Returns the rows and columns of ``docs`` and ``leaks``, an array of
    ``(item, score, question_overlap, answer_overlap, one_word)``, empty for a clean
    document and for one without text; a column of that name is replaced.
    Equal rows of ``items`` count once. An item that is NULL or has no
    words is never found; one of a single word is found wherever that word
    occurs, and marked ``one_word``. Items are indexed in blocks of a bounded
    size, and every block is held against all documents. Term weights come
    from all items, so the number of blocks changes no score.
    """
    kind = StructType(
        [StructField("item", items.schema[item_col].dataType), *(StructField(c, DoubleType()) for c in ("score", "question_overlap", "answer_overlap")), StructField("one_word", BooleanType())]
    )
    known = items.select(F.col(item_col).alias("item"), F.lower(item_text_col).alias("text")).where("text IS NOT NULL").distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil(size / rules.index_bytes)
    found = docs.withColumn("leaks", F.array().cast(ArrayType(kind)))
    if not blocks:
        return found
    known = known.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    listed = stored(known.select("block", "text").mapInArrow(_list_terms, "block long, length long, terms array<long>"), "item_terms")
    n_items, mean, longest = listed.agg(F.count("*"), F.avg("length"), F.max("length")).first()
    terms = listed.select("block", F.explode("terms").alias("term"))
    holders = stored(terms.groupBy("term").agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks")), "item_term_counts")
    for block in range(blocks):
        rows = known.where(F.col("block") == block).orderBy("item", "text").collect()
        if rows:
            own = holders.where(F.array_contains("blocks", F.lit(block).cast("long"))).select("term", "n").toPandas()
            code = own["term"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(code)
            whole = Collection(n_items, mean, longest, code[order], own["n"].to_numpy(np.int64)[order])
            found = _search_block(found, ItemIndex([r[0] for r in rows], [r[1] for r in rows], rules, whole), text_col, kind)
    return found


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (block, text) to the number of terms of each text and the different ones."""
    for batch in batches:
        for texts in slices(batch.column(1)):
            code, doc, _ = _pairs(texts)
            ends = np.searchsorted(doc, np.arange(texts.rows + 1))
            terms = [np.unique(code[a:b]).view(np.int64) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, texts.rows), pa.array(np.diff(ends)), pa.array(terms, pa.list_(pa.int64()))], ["block", "length", "terms"]
            )


def _search_block(docs: DataFrame, index: ItemIndex, text_col: str, kind: StructType) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = [*docs.columns, "_more"]
    arrow = to_arrow_type(kind)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            more: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for texts in slices(batch.column(len(names) - 1)):
                for row, items in index.leaks(texts).items():
                    more[texts.first + row] = [dict(zip(kind.names, (index.ids[i], *items[i], i in index.one_word), strict=True)) for i in sorted(items)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(more, pa.list_(arrow))], names)

    looked = docs.withColumn("_folded", F.lower(text_col)).mapInArrow(look, StructType([*docs.schema, StructField("_more", ArrayType(kind))]))
    return looked.withColumn("leaks", F.concat("leaks", "_more")).drop("_more")


def run_find_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every ``benchmark`` item found in one of ``documents``, a row for each pair."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), "leak.score", "leak.question_overlap", "leak.answer_overlap")
