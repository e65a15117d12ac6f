"""Removing long passages that occur earlier in the collection.

A 100-byte string may repeat anywhere, so texts are cut where their content
says: each 100-byte window goes with its smallest 16-byte gram, and the windows
around one gram form a piece. Equal windows lie in pieces of equal grams.
Grams that occur once are dropped at once; equal pieces are folded into the
first of them. The different pieces around the same gram are brought together
in blocks. Sorting the windows of a block tells which have an earlier match; the
runs of its Burrows-Wheeler transform keep that answer at their ends. A gram
with very many pieces is split, and its windows are matched by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.storage import stored
from epiframe.llm.words import slices, span_hashes
from epiframe.sources.tables import read_table

WINDOW = 100
GRAM = 32
CHUNK = 1 << 18
INDEX_PIECES = 4096  # an index holds less than twice as many; a gram with more is split by window
PLACE_BITS = 21  # enough for the bytes of an index

# What is known of a stretch of windows: it repeats, it is the first of its copies,
# it has an earlier match, or its only window is the first of its kind.
REPEATED, FIRST, MATCHED, EARLIEST = range(4)


def _gram_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code of the gram that starts at each byte."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()
    codes = np.zeros(len(data) - GRAM + 1, np.uint64)
    for i in range(0, GRAM, 8):
        codes ^= codes >> np.uint64(29)
        codes += eight[i : i + len(codes)]
        codes *= np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xC2B2AE3D27D4EB4F)
    return codes


def _pieces(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Gram code, piece code, start and extra windows of each piece of the texts
    in ``data``, where ``ends`` gives the end of each byte's text."""
    for begin in range(0, max(len(data) - WINDOW + 1, 0), CHUNK):
        part = data[begin : begin + CHUNK + WINDOW - 1]
        codes = _gram_codes(part)
        least = (codes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(codes), dtype=np.uint64)
        wide, width = 1, WINDOW - GRAM + 1
        while wide < width:
            step = min(wide, width - wide)
            least = np.minimum(least[:-step], least[step:])
            wide += step
        gram = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        gram[ends[begin : begin + len(gram)] - begin - np.arange(len(gram)) < WINDOW] = -1
        turn = np.flatnonzero(np.diff(gram, prepend=-2, append=-2))
        first, last = turn[:-1], turn[1:] - 1
        full = gram[first] >= 0
        first, last = first[full], last[full]
        yield codes[gram[first]], span_hashes(part, first, last + WINDOW, False), first + begin, last - first


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, tag = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for texts in slices(batch.column(2)):
            for gram, piece, start, more in _pieces(texts.data, np.repeat(texts.offsets[1:], np.diff(texts.offsets))):
                row = np.searchsorted(texts.offsets, start, "right") - 1
                span = (start - texts.offsets[row]) << 8 | more
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (gram.view(np.int64), piece.view(np.int64), doc[texts.first + row], tag[texts.first + row], span)],
                    ["gram", "piece", "doc", "tag", "span"],
                )


class RunIndex:
    """Burrows-Wheeler runs over the windows of some pieces, in corpus order.

    Rows are ordered by the window's bytes, then by place, so a row's
    predecessor with the same window is an earlier match. Within a run of equal
    preceding bytes a match extends to the left, so only matches at run ends are
    kept: ``samples`` holds their places and ``matched`` whether there is one.
    """

    def __init__(self, pieces: list[bytes]):
        lengths = np.array([len(p) for p in pieces])
        text = np.frombuffer(b"".join(pieces) + bytes(WINDOW), np.uint8)
        n = len(text) - WINDOW
        ends = np.cumsum(lengths)
        bits, inside = np.uint64(PLACE_BITS), np.arange(n, dtype=np.uint64)

        def ordered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Places by value and place, and the dense rank of each place's value."""
            both = np.sort(values << bits | inside)
            rows, values = (both & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64), both >> bits
            rank = np.zeros(n, np.uint64)
            rank[rows] = np.cumsum(np.append(False, values[1:] != values[:-1]))
            return rows, rank

        letters, depth = np.zeros(n, np.uint64), 5
        for i in range(depth):
            letters = letters << np.uint64(8) | text[i : n + i]
        rows, rank = ordered(letters)
        while depth < WINDOW:
            step = min(depth, WINDOW - depth)
            rows, rank = ordered(rank << bits | np.concatenate((rank[step:], np.zeros(step, np.uint64))))
            depth += step
        whole = np.zeros(n, bool)
        whole[: ends[-1]] = np.repeat(ends, lengths) - np.arange(ends[-1]) >= WINDOW
        self.places, rows = np.flatnonzero(whole), rows[whole[rows]]
        same = np.append(False, rank[rows[1:]] == rank[rows[:-1]])
        before = text[rows - 1].astype(np.int64)
        opening = np.isin(rows, ends - lengths)
        before[opening] = -1 - np.flatnonzero(opening)
        inner = same & np.append(False, before[1:] == before[:-1])
        # the place before an inner row has a match because that row has one
        carried = np.zeros(n, bool)
        carried[rows[inner] - 1] = True
        sampled = ~carried[rows]
        order = np.argsort(rows[sampled])
        self.samples, self.matched = rows[sampled][order], same[sampled][order]

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of all windows, and whether each has an earlier match."""
        found = np.ones(len(self.places), bool)
        found[np.searchsorted(self.places, self.samples)] = self.matched
        return self.places, found


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of each wanted piece; of pieces to be split, a code for each window."""
    names = ["gram", "doc", "tag", "span", "text"]
    for batch in batches:
        out: list[list] = [[], [], [], [], []]
        for doc, tag, wanted, text in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3), strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for piece in wanted:
                start, more = piece["span"] >> 8, piece["span"] & 255
                part = data[start : start + more + WINDOW]
                if piece["split"]:
                    at = np.arange(more + 1)
                    rows = [(int(code), doc, tag, (start + i) << 8, None) for i, code in enumerate(span_hashes(part, at, at + WINDOW, False).view(np.int64))]
                else:
                    rows = [(piece["gram"], doc, tag, piece["span"], part.tobytes())]
                for column, values in zip(out, zip(*rows, strict=True), strict=True):
                    column.extend(values)
            if len(out[0]) > 20_000:
                yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in out[:4]), pa.array(out[4], pa.binary())], names)
                out = [[], [], [], [], []]
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in out[:4]), pa.array(out[4], pa.binary())], names)


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index pieces, sorted by gram and place, in blocks of whole grams; give the matched windows."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        pieces = [r[4] for r in rows]
        places, found = RunIndex(pieces).matches()
        begins = np.cumsum([0, *map(len, pieces)])
        places = places[found]
        first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        last = np.append(first[1:], len(places)) - 1
        first, last = (places[first], places[last]) if len(places) else (places, places)
        owner = np.searchsorted(begins, first, "right") - 1
        doc, tag, span = (np.array([r[i] for r in rows], np.int64)[owner] for i in (1, 2, 3))
        spans = ((span >> 8) + first - begins[owner]) << 8 | (last - first)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, tag, spans)], ["doc", "tag", "span"])

    block: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if len(block) >= INDEX_PIECES and row[0] != block[-1][0]:
                yield search(block)
                block = []
            block.append(row)
    if block:
        yield search(block)


def _remove(batches: Iterator[pa.RecordBatch], place: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed, runs = [], [], [], []
        for text, known in zip(batch.column(place), batch.column(batch.num_columns - 1), strict=True):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            gone = np.zeros(len(data), bool)
            if known.is_valid:
                events = np.unique(known.values.to_numpy(zero_copy_only=False))
                kind, span = events & 3, events >> 2
                marked = np.concatenate((np.setdiff1d(span[kind == REPEATED], span[kind == FIRST]), span[kind == MATCHED]))
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, marked >> 8, 1)
                np.add.at(edge, (marked >> 8) + (marked & 255) + 1, -1)
                windows = np.cumsum(edge)[:-1] > 0
                windows[span[kind == EARLIEST] >> 8] = False
                begun = np.concatenate(([0], np.cumsum(windows)))
                gone = begun[1:] > begun[np.maximum(np.arange(len(data)) - WINDOW + 1, 0)]
            kept.append(data[~gone].tobytes())
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())], names)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a 100-byte string that starts earlier too.

    Earlier means in a document of smaller id, or before in the same one;
    matches never cross documents and are judged on the input. Returns the
    columns of ``docs`` without the text, then ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept_bytes`` (what is left; a cut may fall
    inside a character). Columns of these names are replaced. A NULL text is
    empty. Rows without an id come last; equal rows are one document, and
    different texts of one id are ordered by a hash.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
    others = [c for c in docs.columns if c not in (*added, text_col)]
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    keyed = docs.select(*others, doc.alias("_doc"), F.xxhash64(text_col).alias("_tag"), F.col(text_col).cast("binary").alias("_text"))
    texts = keyed.select(F.col("_doc").alias("doc"), F.col("_tag").alias("tag"), F.col("_text").alias("text"))

    pieces = texts.where(F.octet_length("text") >= WINDOW).mapInArrow(_cut, "gram long, piece long, doc long, tag long, span long")
    often = pieces.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    repeated = stored(pieces.join(often, "gram", "left_semi"), "repeated")
    place = F.struct("doc", "tag", "span")
    firsts = stored(repeated.groupBy("gram", "piece").agg(F.min(place).alias("place")).select("gram", "place.*"), "firsts")
    variants = firsts.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram", (F.col("n") > INDEX_PIECES).alias("split"))
    compared = firsts.join(variants, "gram")
    wanted = stored(compared.groupBy("doc", "tag").agg(F.collect_list(F.struct("gram", "span", "split")).alias("wanted")), "wanted")
    fetched = stored(texts.join(wanted, ["doc", "tag"]).select("doc", "tag", "wanted", "text").mapInArrow(_fetch, "gram long, doc long, tag long, span long, text binary"), "pieces")

    matched = (
        fetched.where("text IS NOT NULL").distinct()
        .repartition("gram").sortWithinPartitions("gram", "doc", "tag", "span")
        .mapInArrow(_match, "doc long, tag long, span long")
    )
    earliest = fetched.where("text IS NULL").groupBy("gram").agg(F.min(place).alias("place")).select("place.*")
    split = compared.where("split")

    def event(rows: DataFrame, kind: int) -> DataFrame:
        code: Column = F.shiftleft("span", 2).bitwiseOR(F.lit(kind))
        return rows.select(F.col("doc").alias("_doc"), F.col("tag").alias("_tag"), code.alias("event"))

    events = event(repeated, REPEATED).union(event(firsts, FIRST)).union(event(matched, MATCHED)).union(event(split, MATCHED)).union(event(earliest, EARLIEST))
    known = events.groupBy("_doc", "_tag").agg(F.collect_list("event").alias("_known"))
    names = [*others, *added]
    joined = keyed.join(known, ["_doc", "_tag"], "left").select(*others, "_text", "_known")
    kinds = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields[:-2]), "n_bytes long, n_removed long, n_spans long, kept_bytes binary"])
    return joined.mapInArrow(lambda batches: _remove(batches, len(others), names), kinds)


def run_remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without its repeated passages."""
    found = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
