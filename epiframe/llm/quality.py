"""Quality rules: how far a document strays from ordinary text.

Each document's histogram of character classes and of common words is
compared with references by the Jensen-Shannon distance. The references are
the histograms summed over all plain documents of a language. A text in a
language whose common words are known is held against the nearest of those
languages, any other text against the character classes of its own language.
Texts without a language, and those too short for a histogram to mean anything,
are judged by the base rules alone, which count words and repeated five-word runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from epiframe.llm.words import SPACE, Texts, mix, slices, span_hashes
from epiframe.sources.tables import read_table

# Frequent function words by language.
COMMON_WORDS = {
    "en": "the of and to in is that for it was on as with be by this are at from or an have not they which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il",
}

UPPER, LOWER, DIGIT, BLANK, STOP, MARK, OTHER = range(7)
CLASSES = 7
_CLASS = np.full(256, OTHER, np.int8)
_CLASS[0x21:0x7F] = MARK
_CLASS[SPACE] = BLANK
_CLASS[0x30:0x3A] = DIGIT
_CLASS[0x41:0x5B] = UPPER
_CLASS[0x61:0x7B] = LOWER
_CLASS[list(b".,;:'\"?()-")] = STOP
_CLASS[0x80:0xC0] = -1  # inside a character

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass(frozen=True)
class QualityRules:
    """Parameters: fewest words, most repeated words in percent, the greatest
    distance of either histogram, and the least counts for it to be judged."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.2
    max_word_distance: float = 0.4
    min_chars: int = 400
    min_text_words: int = 50


def _common() -> np.ndarray:
    words = sorted({w.encode() for text in COMMON_WORDS.values() for w in text.split()})
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    return np.sort(span_hashes(data, np.concatenate(([0], ends[:-1])), ends, True))


def _class_counts(texts: Texts) -> np.ndarray:
    row = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))
    kind = _CLASS[texts.data]
    whole = kind >= 0
    return np.bincount(row[whole] * CLASSES + kind[whole], minlength=texts.rows * CLASSES).reshape(-1, CLASSES)


def _word_counts(texts: Texts, common: np.ndarray) -> np.ndarray:
    """Counts of each common word, and of all other words, in each text.

    Words are stripped of the marks around them first.
    """
    inside = np.flatnonzero(_LETTER[texts.data])
    starts, ends = texts.starts, texts.ends
    first, last = np.searchsorted(inside, starts), np.searchsorted(inside, ends) - 1
    full = first <= last
    codes = span_hashes(texts.data, inside[first[full]], inside[last[full]] + 1, True)
    spot = np.minimum(np.searchsorted(common, codes), len(common) - 1)
    spot = np.where(common[spot] == codes, spot, len(common))
    width = len(common) + 1
    return np.bincount(texts.text_of_word[full] * width + spot, minlength=texts.rows * width).reshape(-1, width)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Mask of the values that occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    mask = np.zeros(len(keys), bool)
    mask[order[1:]] = same
    mask[order[:-1]] |= same
    return mask


def _base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts behind the base rules, per text."""
    rows, at, words = texts.rows, texts.word_offsets, texts.hashes(fold=False)
    n_words = np.diff(at)
    lead = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    chars = lead[texts.ends] - lead[texts.starts]
    doc = texts.text_of_word
    salt = mix(np.arange(rows, dtype=np.uint64) + np.uint64(1))

    in_window = np.zeros(len(words) + 1, np.int64)
    if len(words) >= 5:
        runs = np.zeros(len(words) - 4, np.uint64)
        for i in range(5):
            runs = mix(runs + words[i : len(words) - 4 + i])
        whole = np.flatnonzero(doc[4:] == doc[:-4])
        twice = whole[_repeated(runs[whole] ^ salt[doc[whole]])]
        np.add.at(in_window, twice, 1)
        np.add.at(in_window, twice + 5, -1)
    repeat = np.cumsum(in_window[:-1]) > 0

    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.unique(np.concatenate((texts.offsets[:-1], breaks + 1)))
    starts = starts[starts < len(texts.data)]
    ends = np.concatenate((starts[1:], [len(texts.data)]))
    cut = (ends > starts) & (texts.data[ends - 1] == 0x0A) if len(starts) else np.zeros(0, bool)
    ends = ends - cut
    has_word = np.searchsorted(texts.starts, starts) < np.searchsorted(texts.starts, ends)
    starts, ends = starts[has_word], ends[has_word]
    line_doc = np.searchsorted(texts.offsets, starts, "right") - 1
    lines = span_hashes(texts.data, starts, ends, False) ^ salt[line_doc]
    _, first = np.unique(lines, return_index=True)
    again = np.ones(len(lines), bool)
    again[first] = False

    total = lambda where, weight=None: np.bincount(where, weight, rows).astype(np.int64)
    row = np.repeat(np.arange(rows), np.diff(texts.offsets))
    return {
        "n_words": n_words,
        "word_chars": total(doc, chars),
        "n_symbols": total(row[_SYMBOL[texts.data]]),
        "n_dup_lines": total(line_doc[again]),
        "n_repeat_words": total(doc[repeat]),
    }


def _distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row to the nearest reference, 0 to 1."""
    share = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    best = np.ones(len(share))
    for other in references / np.maximum(references.sum(1, keepdims=True), 1):
        middle = (share + other) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            terms = np.where(share > 0, share * np.log2(share / middle), 0) + np.where(other > 0, other * np.log2(other / middle), 0)
        best = np.minimum(best, np.sqrt(np.maximum(terms.sum(1) / 2, 0)))
    return best


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Histograms ``(lang, place, n)`` of each language, over all rows.

    The first places count character classes; the others count common words
    and are there only for languages that have some in ``COMMON_WORDS``. Rows
    without a language are left out, and so are texts mostly in capitals or
    with a mark other than punctuation in every hundred characters.
    """
    common = _common()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, code = np.unique(np.array(batch.column(0).to_pylist(), object), return_inverse=True)
            worded = np.array([name in COMMON_WORDS for name in names], bool)
            found = np.zeros((len(names), CLASSES + len(common) + 1), np.int64)
            for texts in slices(batch.column(1)):
                own = code[texts.first : texts.first + texts.rows]
                classes = _class_counts(texts)
                other_script = ~worded[own] & (classes[:, OTHER] > classes[:, UPPER] + classes[:, LOWER])
                plain = ((2 * classes[:, UPPER] < classes[:, LOWER]) | other_script) & (100 * classes[:, MARK] < classes.sum(1))
                np.add.at(found, own[plain], np.hstack((classes, _word_counts(texts, common)))[plain])
            found[~worded, CLASSES:] = 0
            for name, counts in zip(names, found, strict=True):
                sums[name] = sums.get(name, 0) + counts
        for name, counts in sums.items():
            place = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(place), pa.string()), pa.array(place), pa.array(counts[place])], ["lang", "place", "n"])

    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), F.col(text_col).cast("binary"))
    return known.mapInArrow(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))


def quality(docs: DataFrame, references: DataFrame | None = None, text_col: str = "text", rules: QualityRules = QualityRules(), lang_col: str = "lang") -> DataFrame:
    """Count and judge every document.

    Returns the columns of ``docs`` and ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``class_distance``, ``word_distance`` and ``kept``; columns of these
    names are replaced. ``references`` comes from
    :func:`language_references` and is made from ``docs`` if not given. A
    NULL or empty text has counts of 0, fails the base rules and goes; a
    distance is NULL where the text is too short to judge by it or its
    language has no reference; the one of words also where no common words of
    the language are known.
    """
    common = _common()
    width = CLASSES + len(common) + 1
    rows = (language_references(docs, text_col, lang_col) if references is None else references).collect()  # a fixed number of counts for each language
    known = {r["lang"]: np.zeros(width) for r in rows if r["n"]}
    for r in rows:
        if r["n"]:
            known[r["lang"]][r["place"]] = r["n"]
    table = np.array([known[k] for k in sorted(known) if k in COMMON_WORDS]).reshape(-1, width)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    added = [*counts, "base_failed", "class_distance", "word_distance", "kept"]
    plain = docs.drop(*added)
    names = [*plain.columns, *added]
    place, lang_place = names.index(text_col), names.index(lang_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array([x if x in known else "" for x in batch.column(lang_place).to_pylist()], object)
            for texts in slices(batch.column(place)):
                base = _base_counts(texts)
                n = base["n_words"]
                failed = (n < rules.min_words) | (100 * base["n_repeat_words"] > rules.max_repeat_percent * n)
                classes, words = _class_counts(texts), _word_counts(texts, common)
                lang = langs[texts.first : texts.first + texts.rows]
                worded = np.array([x in COMMON_WORDS for x in lang], bool)
                short = (classes.sum(1) < rules.min_chars) | (lang == "")
                few = (words.sum(1) < rules.min_text_words) | ~worded
                strange = _distance(classes, table[:, :CLASSES])
                for name in set(lang[~worded]) - {""}:
                    strange[lang == name] = _distance(classes[lang == name], known[name][None, :CLASSES])
                foreign = _distance(words, table[:, CLASSES:])
                kept = ~failed & (short | (strange <= rules.max_class_distance)) & (few | (foreign <= rules.max_word_distance))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(texts.first, texts.rows).columns, *(pa.array(base[c]) for c in counts), pa.array(failed),
                     pa.array(strange, mask=short), pa.array(foreign, mask=few), pa.array(kept)],
                    names,
                )

    kinds = [LongType()] * 5 + [BooleanType(), DoubleType(), DoubleType(), BooleanType()]
    new = [StructField(name, kind) for name, kind in zip(added, kinds, strict=True)]
    return plain.mapInArrow(judge, StructType([*plain.schema, *new]))


def run_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every one of ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    return quality(docs.select("doc_id", "text", "lang"), language_references(docs)).drop("text", "lang")
