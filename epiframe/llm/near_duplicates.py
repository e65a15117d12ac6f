"""Near-duplicate documents by min-max hashing.

Every document becomes the set of its distinct word shingles. Under each
hash permutation both the smallest and the largest value are kept, which
gives two signature values for one evaluation. Documents whose signatures
agree in a whole band are candidates; candidates are compared on their full
sets, and linked documents form groups.

Equal sets are folded into one representative first, so thousands of exact
copies cost one comparison. Candidate groups are compared inside tasks of a
bounded size: a larger group is cut into classes of similar set size and
blocks, and every pair of blocks is compared, so no link is lost and no list
of pairs is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.components import connected_components
from epiframe.llm.storage import stored
from epiframe.llm.words import Texts, mix, slices
from epiframe.sources.tables import read_table

_WORD = [np.uint64(x) for x in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


@dataclass(frozen=True)
class NearDuplicates:
    """Parameters: words per shingle, the least similarity in percent that
    links two documents, signature values per band, the share of pairs at
    just that similarity that may meet in no band, and the number of
    shingles that one comparison task holds."""

    shingle_words: int = 5
    percent: int = 80
    band_values: int = 8
    miss: float = 1e-5
    block_shingles: int = 1_000_000

    @property
    def bands(self) -> int:
        return ceil(log(self.miss) / log(1 - (self.percent / 100) ** self.band_values))


def shingle_sets(texts: Texts, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of each text, sorted, and where each text's begin.

    The upper bits of a code hold the text's place in the slice; the lower
    52 hold the shingle's hash. A text with fewer than ``k`` words has its
    whole word sequence as one shingle, and one without words has none.
    """
    words, at = texts.hashes(), texts.word_offsets
    counts = np.diff(at)
    size = np.minimum(counts, k)
    last = np.repeat(at[1:] - size, counts)
    begin = np.flatnonzero(np.arange(len(words)) <= last)
    doc = texts.text_of_word[begin]
    code = np.zeros(len(begin), np.uint64)
    for i in range(k):
        there = size[doc] > i
        nth = np.where(there, words[np.minimum(begin + i, max(len(words) - 1, 0))], np.uint64(i + 1)) if len(words) else code
        code = mix(code * _WORD[0] + nth * _WORD[1] + _WORD[2])
    code = (doc.astype(np.uint64) << np.uint64(52)) | (code >> np.uint64(12))
    code.sort()
    if len(code):
        code = code[np.concatenate(([True], code[1:] != code[:-1]))]
    # the end is the length itself: the bound of a 4,097th text does not fit 64 bits
    begins = np.searchsorted(code, np.arange(texts.rows, dtype=np.uint64) << np.uint64(52))
    return code, np.append(begins, len(code))


def _signer(spec: NearDuplicates):
    """Arrow mapper from (id, text) to set size, set hash and band keys."""
    half = spec.band_values // 2
    random = np.random.RandomState(97)
    factors = random.randint(0, 1 << 31, spec.bands * half, dtype=np.int64).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.randint(0, 1 << 32, spec.bands * half, dtype=np.int64).astype(np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                codes, at = shingle_sets(texts, spec.shingle_words)
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                keys = np.zeros((texts.rows, spec.bands), np.uint64)
                sums = np.zeros((2, texts.rows), np.uint64)
                if len(full):
                    begins = at[:-1][full]
                    low = codes & np.uint64((1 << 52) - 1)
                    mixed = mix(low)
                    sums[0, full] = np.add.reduceat(mixed, begins)
                    sums[1, full] = np.add.reduceat(mix(mixed + _WORD[2]), begins)
                    short = (mixed >> np.uint64(32)).astype(np.uint32)
                    for band in range(spec.bands):
                        key = np.full(len(full), band + 1, np.uint64)
                        for i in range(band * half, band * half + half):
                            value = short * factors[i]
                            value += shifts[i]
                            value ^= value >> np.uint32(15)
                            value *= np.uint32(0x2C1B3C6D)
                            key = mix(key * _WORD[0] + np.minimum.reduceat(value, begins))
                            key = mix(key * _WORD[1] + np.maximum.reduceat(value, begins))
                        keys[full, band] = key
                flat = pa.array(keys.view(np.int64).ravel())
                ends = pa.array(np.arange(texts.rows + 1, dtype=np.int32) * spec.bands)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.rows), pa.array(sizes.astype(np.int64)),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), pa.ListArray.from_arrays(ends, flat)],
                    ["node", "n_shingles", "set_a", "set_b", "keys"],
                )

    return sign


def _links(ids: list, sets: list[np.ndarray], percent: int) -> Iterator[tuple]:
    """Edges that join the linked ones of a block: exact, found by rare shingles.

    Two sets can only be similar enough if they share one of their rarest
    shingles, so each set is compared with those that do. Sets already
    joined are not compared again.
    """
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    values, spot, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(values))
    ranked, at = rank[spot], 0
    own: list[np.ndarray] = []
    for s in sets:
        own.append(np.sort(ranked[at : at + len(s)]))
        at += len(s)
    seen: dict[int, list[int]] = {}
    whole: dict[int, set] = {}
    for x in sorted(range(len(ids)), key=lambda i: len(sets[i])):
        n = len(own[x])
        prefix = own[x][: n - -(-percent * n // 100) + 1].tolist()
        mine: set | None = None
        tried = set()
        for token in prefix:
            for y in seen.get(token, ()):
                if y in tried or root(y) == root(x):
                    continue
                tried.add(y)
                m = len(own[y])
                if 100 * m < percent * n:
                    continue
                mine = mine if mine is not None else set(own[x].tolist())
                if y not in whole:
                    whole[y] = set(own[y].tolist())
                shared = len(mine & whole[y])
                if 100 * shared >= percent * (n + m - shared):
                    parent[root(y)] = root(x)
            seen.setdefault(token, []).append(x)
    for x in range(len(ids)):
        if root(x) != x:
            yield ids[x], ids[root(x)]


def _comparer(spec: NearDuplicates):
    """Arrow mapper over rows sorted by unit: compares the texts of each unit."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, ids, sets = None, [], []
        found: list[tuple] = []
        for batch in batches:
            units, nodes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for texts in slices(batch.column(2)):
                codes, at = shingle_sets(texts, spec.shingle_words)
                codes &= np.uint64((1 << 52) - 1)
                for i in range(texts.rows):
                    row = texts.first + i
                    if units[row] != unit:
                        if len(ids) > 1:
                            found += _links(ids, sets, spec.percent)
                        unit, ids, sets = units[row], [], []
                    ids.append(nodes[row])
                    sets.append(codes[at[i] : at[i + 1]].copy())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in found], batch.column(1).type) for k in (0, 1)], ["a", "b"])
                found = []
        if len(ids) > 1 and (found := list(_links(ids, sets, spec.percent))):
            yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return compare


def _units(members: DataFrame, spec: NearDuplicates) -> DataFrame:
    """Spread the members of candidate groups over bounded units of comparison.

    A group within the block size is one unit. A larger one is cut by set
    size, since linked sets differ by less than a class in size, and each
    pair of neighbouring classes into blocks of which every pair is a unit.
    """
    totals = members.groupBy("grp").agg(F.sum("n_shingles").alias("total"))
    known = members.join(totals, "grp")
    small = known.where(F.col("total") <= spec.block_shingles).select("node", F.struct("grp", *(F.lit(0).alias(c) for c in "cij")).alias("unit"))
    width = -log(spec.percent / 100)
    level = F.floor(F.log(F.col("n_shingles").cast("double")) / width).cast("int")
    large = known.where(F.col("total") > spec.block_shingles).select("node", "grp", "n_shingles", F.explode(F.array(level, level - 1)).alias("c"))
    blocks = large.groupBy("grp", "c").agg(F.ceil(F.sum("n_shingles") / F.lit(spec.block_shingles / 2)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = large.join(blocks, ["grp", "c"]).select("node", "grp", "c", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    large = paired.select("node", F.struct("grp", "c", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("unit"))
    return small.union(large)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", spec: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Group the documents whose shingle sets are similar, directly or in a chain.

    Returns ``(id_col, n_shingles, component_id, kept)``, one row for each
    input row: the set's size, the smallest id of its group and whether the
    document is that one. Ids are integers. A text that is NULL or has no
    words is linked with nothing and kept. A row without an id is kept and
    has no group. Rows that share an id count as one document. Other
    columns are ignored.
    """
    signed = stored(
        docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
            _signer(spec), "node long, n_shingles long, set_a long, set_b long, keys array<long>"
        ),
        "signatures",
    )
    full = signed.where("n_shingles > 0 AND node IS NOT NULL")
    copies = ["n_shingles", "set_a", "set_b"]
    classes = full.groupBy(*copies).agg(F.min("node").alias("first"))
    firsts = stored(full.join(classes.select(F.col("first").alias("node"), *copies), ["node", *copies], "left_semi"), "firsts")
    banded = firsts.select("node", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key", "low")
    candidates = banded.join(shared, "key").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()
    groups = stored(connected_components(candidates).withColumnRenamed("component", "grp"), "candidates")
    units = _units(groups.join(firsts.select("node", "n_shingles").distinct(), "node"), spec)
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("binary").alias("text"))
    links = (
        texts.join(units, "node").select("unit", "node", "text")
        .repartition("unit").sortWithinPartitions("unit", "node")
        .mapInArrow(_comparer(spec), "a long, b long")
    )
    linked = connected_components(stored(links, "links")).withColumnRenamed("node", "first")
    component = F.coalesce("component", "first", "node")
    return (
        signed.join(classes, copies, "left").join(linked, "first", "left")
        .select(F.col("node").alias(id_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85% of their 3-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), spec=NearDuplicates(shingle_words=3, percent=85))
