"""Phrases whose words stand together more often than chance would have it.

Phrases are counted by partitioning. The collection is read in shards, and each
is searched for all phrases that are frequent in it, by a support ``t`` lowered to
two thirds of what its share of all bytes asks for. A phrase that a shard does not
report occurs there ``t - 1`` times at most, which adds up to less than two thirds of
``support``. So a phrase sought exceeds ``t - 1`` in the shards that report it by
more than a third of ``support`` in sum, and all phrases that do are candidates.
A second reading counts the candidates exactly. Both readings have few tasks for each core. The
first so has large shards with a high ``t``, and the second adds up the counts of a task's
shards before it sends them on.

The candidates are kept as a bit map over their hashes, which grows with the collection so that
few phrases share a bit. Phrases
that share a bit are reported as one, and a phrase that shares a bit with a
candidate is counted as well and dropped by its exact count, so the map's size
changes the work but never the result. Within a shard phrases are told apart by
64-bit hashes, between shards by their text. Once the shards are so many that
``t`` is 1, the first reading reports every phrase.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.storage import stored
from epiframe.llm.words import mix, span_hashes
from epiframe.sources.tables import read_table

SHARD_BYTES, PART_BYTES = 1 << 26, 1 << 20
COUNTED_BYTES = 1 << 23  # a shard of the second reading
HELD_BYTES = 1 << 25  # of counts that a task holds to add more to them
ROWS_SENT = 1 << 16  # at a time
TASKS_PER_CORE = 2
MAP_BITS, MOST_MAP_BITS = 26, 31
BYTES_PER_BIT = 8  # of text; a text has less than one phrase a byte
GROUP_BITS = 15  # what Spark's bitmap functions put in one row
NO_LANGUAGE = "und"

_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_KINDS = np.zeros(256, np.uint8)  # 0 in a word, 1 between words, 2 between pieces
_KINDS[[0x20, 0x09]] = 1
_KINDS[[*b".,;:!?\n\v\f\r"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


@dataclass
class Part:
    """Words of some texts of a shard, in order."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray  # of word and language
    follows: np.ndarray  # does the next word stand in the same piece?
    begins: np.ndarray  # of texts
    languages: list[str]  # of texts

    def languages_at(self, words: np.ndarray) -> list[str]:
        return [self.languages[i] for i in np.searchsorted(self.begins, self.starts[words], "right") - 1]


def _part(texts: list[bytes], languages: list[str]) -> Part:
    """``texts`` are joined by line feeds, which part pieces anyway."""
    data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    kinds = _KINDS[data]
    inside = np.concatenate(([False], kinds == 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1]).astype(np.int32 if len(data) < 1 << 31 else np.int64)
    starts, ends = edges[::2], edges[1::2]
    follows = np.ones(len(starts) + 1, bool)
    follows[np.searchsorted(starts, np.flatnonzero(kinds == 2))] = False  # word after the break
    begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    known = {name: int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in set(languages)}
    salts = np.array([known[name] for name in languages], np.uint64)
    text_of_word = np.searchsorted(begins, starts, "right") - 1
    hashes = mix(span_hashes(data, starts, ends, fold=False) + salts[text_of_word])
    return Part(data, starts, ends, hashes, follows[1:], begins, languages)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Part, int]]:
    """Parts and the bytes of text in them; long texts are cut between pieces."""
    texts: list[bytes] = []
    languages: list[str] = []
    size = cut_bytes = 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text = text.as_py() or b""
            at = 0
            while True:
                found = _BREAK.search(text, at + PART_BYTES)
                to = found.end() if found else len(text)
                texts.append(text[at:to])
                languages.append(language)
                size += to - at
                at = to
                if size >= PART_BYTES:
                    yield _part(texts, languages), size
                    texts, languages, size = [], [], 0
                if at >= len(text):
                    break
    if texts:
        yield _part(texts, languages), size


def _shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int | None = None, keep: Callable[[Part], Any] = lambda part: part
) -> Iterator[tuple[list, int]]:
    """What ``keep`` takes of the parts of each shard, and the bytes of text in it."""
    shard_bytes = shard_bytes or SHARD_BYTES
    parts, size = [], 0
    for part, n in _parts(batches):
        parts.append(keep(part))
        size += n
        if size >= shard_bytes:
            yield parts, size
            parts, size = [], 0
    if parts:
        yield parts, size


def _longer(hashes: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the phrases of ``length`` words that begin at each word, from those one word shorter."""
    longer = hashes[: len(hashes) - 1] * np.uint64(0x9E3779B97F4A7C15)
    longer += words[length - 1 :]
    return mix(longer)


def _sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of equal keys."""
    firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return firsts, np.diff(np.append(firsts, len(keys)))


def _map_bits(total: int) -> int:
    """Bits of a phrase's hash that choose its place in the map of a collection of ``total`` bytes."""
    return min(MOST_MAP_BITS, max(MAP_BITS, (total // BYTES_PER_BIT).bit_length()))


def _phrase_bits(words: np.ndarray, follows: np.ndarray, length: int, map_bits: int) -> np.ndarray:
    """Map bits of all phrases of ``length`` words in a part."""
    hashes, whole = words, np.ones(len(words), bool)
    for size in range(2, length + 1):
        hashes = _longer(hashes, words, size)
        whole = whole[:-1] & follows[size - 2 : len(follows) - 1]
    return (hashes[whole] >> np.uint64(64 - map_bits)).astype(np.int32)


def _repeated(keys: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys found ``least`` times or more, and how often; sorts ``keys``."""
    keys.sort()
    starts = max(0, len(keys) - least + 1)
    often = keys[:starts] == keys[len(keys) - starts :]
    often[1:] &= keys[1:starts] != keys[: max(0, starts - 1)]
    firsts = np.flatnonzero(often)
    found = keys[firsts]
    return found, np.searchsorted(keys, found, "right") - firsts


def _local_phrases(parts: list[tuple[np.ndarray, np.ndarray]], least: int, longest: int, map_bits: int) -> Iterator[pa.RecordBatch]:
    """Map bits of the phrases that occur ``least`` times or more in a shard, and by how many they exceed ``least - 1``."""
    for length in range(1, longest + 1):
        bits, counts = _repeated(np.concatenate([_phrase_bits(*part, length, map_bits) for part in parts]), least)
        yield pa.RecordBatch.from_arrays([pa.array(bits), pa.array((counts - least + 1).astype(np.int32))], ["bit", "excess"])


def _candidate_map(texts: DataFrame, support: int, longest: int) -> bytes:
    """A bit map over the hashes of all phrases that can be frequent."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    map_bits = _map_bits(total)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts, size in _shards(batches, keep=lambda part: (part.hashes, part.follows)):
            yield from _local_phrases(parts, max(1, -(-2 * support * size // (3 * total))), longest, map_bits)

    reported = texts.mapInArrow(mine, "bit int, excess int").groupBy("bit").agg(F.sum("excess").alias("excess"))
    bits = reported.where(3 * F.col("excess") > support).select(
        F.shiftright("bit", GROUP_BITS).alias("number"), F.col("bit").bitwiseAND((1 << GROUP_BITS) - 1).cast("long").alias("place")
    )
    found = bytearray(1 << map_bits - 3)
    for number, flags in bits.groupBy("number").agg(F.bitmap_construct_agg("place")).toLocalIterator():  # as many rows as the map has groups at most
        at = number << GROUP_BITS - 3
        found[at : at + len(flags)] = flags
    return bytes(found)


def _shard_counts(parts: list[Part], candidates: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the candidates in a shard, and under an empty phrase those of all words."""
    words = np.concatenate([p.hashes for p in parts])
    follows = np.concatenate([p.follows for p in parts])
    totals: Counter[str] = Counter()
    for part in parts:
        sizes = np.diff(np.searchsorted(part.starts, np.append(part.begins, len(part.data))))
        for language, size in zip(part.languages, sizes.tolist()):
            totals[language] += size
    yield _count_rows(list(totals), [b""] * len(totals), list(totals.values()))
    map_bits = len(candidates).bit_length() + 2
    first_word = np.cumsum([0, *(len(p.starts) for p in parts)])
    hashes, likely = words, np.ones(len(words), bool)
    for length in range(1, longest + 1):
        if length > 1:
            if len(hashes) < 2:
                break
            hashes = _longer(hashes, words, length)
            likely = likely[:-1] & likely[1:] & follows[length - 2 : len(follows) - 1]
        at = np.flatnonzero(likely)
        bit = hashes[at] >> np.uint64(64 - map_bits)
        at = at[candidates[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]
        likely = np.zeros(len(hashes), bool)
        likely[at] = True
        at = at[np.argsort(hashes[at])]
        firsts, counts = _sorted_runs(hashes[at])
        at = at[firsts]
        order = np.argsort(at)  # part by part
        at, counts = at[order], counts[order]
        for i, part in enumerate(parts):  # a part's phrases at a time, however many there are
            begin, end = np.searchsorted(at, first_word[i : i + 2])
            if begin == end:
                continue
            mine = at[begin:end] - first_word[i]
            data = part.data.tobytes()
            spans = zip(part.starts[mine].tolist(), part.ends[mine + length - 1].tolist())
            yield _count_rows(part.languages_at(mine), [b" ".join(data[a:b].split()) for a, b in spans], counts[begin:end])


def _count_rows(languages: list[str], phrases: list[bytes], counts: np.ndarray | list[int]) -> pa.RecordBatch:
    arrays = [pa.array(languages, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, ["lang", "phrase", "n"])


def _added_up(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal phrases.

    When the phrases held pass ``HELD_BYTES``, the rarer half or more is passed on, since the others
    are the likelier to come again.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in counts:
        held.append(batch)
        size += batch.nbytes
        if size >= HELD_BYTES:
            sums = _sums(held)
            if 2 * sums.nbytes > HELD_BYTES:
                n = sums["n"].to_numpy()
                frequent = n > np.median(n)
                yield from sums.filter(pa.array(~frequent)).to_batches(ROWS_SENT)
                sums = sums.filter(pa.array(frequent))
            held, size = sums.to_batches(), sums.nbytes
    if held:
        yield from _sums(held).to_batches(ROWS_SENT)


def _sums(counts: list[pa.RecordBatch]) -> pa.Table:
    sums = pa.Table.from_batches(counts).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return sums.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])


def _task_counts(batches: Iterator[pa.RecordBatch], candidates: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the candidates in all shards of a task."""
    shards = _shards(batches, COUNTED_BYTES)
    return _added_up(rows for parts, _ in shards for rows in _shard_counts(parts, candidates, longest))


def frequent_phrases(docs: DataFrame, support: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Count every phrase of 1 to ``longest`` words that occurs ``support`` times or more in its language.

    Texts are cut at ``.,;:!?`` and line ends into pieces, and these at blanks
    and tabs into words; A-Z reads as a-z. Occurrences within pieces count, overlapping ones
    too. Returns ``(lang, phrase, n)`` with the words joined by blanks, and for
    each language a row with an empty phrase and the number of all its words.
    A NULL text is empty, a NULL language ``und``. Repeated rows count each
    time; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    context = docs.sparkSession.sparkContext
    texts = texts.coalesce(TASKS_PER_CORE * context.defaultParallelism)
    shared = context.broadcast(_candidate_map(texts, support, longest))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _task_counts(batches, np.frombuffer(shared.value, np.uint8), longest)

    counts = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= support) | (F.col("phrase") == ""))


def _joined(words: Column, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000, absorbed_percent: int = 100, **columns: str) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how strongly their words attract each other.

    A phrase found ``a`` times among ``n`` words is cut in two where that
    gives the lowest score ``floor(1000 * a * n / (l * r))``, ``l`` and ``r``
    being the counts of its parts; the shortest first part wins ties. A phrase
    is left out if a longer one that contains it is found at least
    ``absorbed_percent`` percent as often. Returns ``(lang, rank, phrase, a, l, r, n, score)``.
    See :func:`frequent_phrases` for what counts as a phrase and for odd rows.
    """
    found = stored(frequent_phrases(docs, support, longest, **columns), "phrases")
    counts = found.where("phrase != ''")
    totals = found.where("phrase = ''").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).where(F.size("words") > 1)

    size = F.size("words")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.col("words"), 1, F.col("k")).alias("first"), _joined(F.col("words"), F.col("k") + 1, size).alias("rest"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    parts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    # Whole numbers of up to 38 digits, since the products can pass 64 bits.
    score = F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * total) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    weakest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("cut"))

    # A phrase is found no more often than any phrase inside it, so the next longer ones decide.
    shorter = F.array(_joined(F.col("words"), 1, size - 1), _joined(F.col("words"), 2, size - 1))
    around = phrases.where(size > 2).select("lang", F.explode(shorter).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def run_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, sf_dir, "documents"))
