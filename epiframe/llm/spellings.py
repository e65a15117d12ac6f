"""Grouping words that are spelled almost alike under their most frequent form.

Two words are near if one inserted, deleted or replaced letter parts them. They
are found among the rotations of the words, each marked with a terminator at its end. Write a
word as ``a c b`` with one letter ``c`` to edit. The rotation ``b $ a c`` ends in
that letter, so all words that differ there alone stand together in the
sorted rotations, in the range of the prefix ``b $ a``; and the word without the
letter has ``b $ a`` itself as a rotation. Such a range holds one word for each letter of the alphabet at
most. It is scanned once, and each of its words takes along how many neighbours it
has there and the most frequent of them, so that pairs are never written out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.storage import stored

END = "\0"
KEPT_WORDS = 400_000

LETTERS = bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)])  # in Latin-1
#: Latin-1 text with A-Z in lower case and a blank for all that is no letter.
WORDS_ONLY = bytes((c + 32 if c < 0x5B else c) if c in LETTERS else 0x20 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1: runs of ``[A-Za-z\\u00C0-\\u00FF]``, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(WORDS_ONLY).split()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word occurs in all texts, as ``(word, n)``; see :func:`words_of`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > KEPT_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame, ratio: int = 5) -> DataFrame:
    """For each distinct ``word`` with its count ``n``: how many others are near, and its usual form.

    The form is the near word of largest ``n`` (the first in code-point order
    among equals) if that is at least ``ratio`` times the word's own, else
    NULL. Returns ``(word, n, n_near, form, form_n)``.
    """
    marked = F.concat("word", F.lit(END))
    rotated = lambda start, end: F.concat(F.substring(marked, start, F.length(marked)), F.substring("word", F.lit(1), end))
    at = F.col("at")
    whole = F.struct(rotated(at + 1, at).alias("prefix"), F.lit(None).cast("string").alias("letter"))
    edited = F.struct(rotated(at + 2, at).alias("prefix"), F.substring("word", at + 1, F.lit(1)).alias("letter"))
    rotations = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    # The last rotation begins with the terminator and has no letter after it to skip.
    both = F.when(at < F.length("word"), F.array(whole, edited)).otherwise(F.array(whole))
    rotations = rotations.select("word", "n", F.inline(both))

    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("less"), "word")
    # Where a letter is doubled, leaving out either gives the same word: only the last one counts.
    again = F.coalesce(F.col("letter") == F.substring("prefix", 1, 1), F.lit(False))
    scanned = rotations.select(
        "word", "n", "letter", again.alias("again"),
        F.count("*").over(group).alias("all"), F.count("letter").over(group).alias("edited"),
        F.count_if(again).over(group).alias("repeats"),
        F.first(entry).over(ranked).alias("best"), F.nth_value(entry, 2).over(ranked).alias("second"),
    )
    others = F.when(F.col("letter").isNull(), F.col("edited") - F.col("repeats")).otherwise(
        F.col("edited") - 1 + F.when(F.col("again"), 0).otherwise(F.col("all") - F.col("edited"))
    )
    best = F.when(F.col("best.word") != F.col("word"), F.col("best")).otherwise(F.col("second"))
    near = scanned.groupBy("word", "n").agg(F.sum(others).alias("n_near"), F.min(best).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    return near.select("word", "n", "n_near", F.when(fits, F.col("best.word")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n"))


def spelling_groups(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """Group the words of all texts by spelling.

    Takes the words of at least ``shortest`` letters and ``least`` occurrences.
    Returns ``(word, form, root, n, n_near, form_n)``: see :func:`near_words`; the root is reached from the word by
    following forms to the last one, and is the word itself if it has none.
    A NULL text has no words; repeated rows count each time, and other columns are ignored.
    """
    if ratio < 2 or least < 1:
        raise ValueError("a form must be more frequent than its word")
    words = stored(count_words(docs, text_col).where((F.length("word") >= shortest) & (F.col("n") >= least)), "words")
    near = stored(near_words(words, ratio), "near-words")
    roots = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio at each step, which bounds the steps; each round doubles those taken.
    most, steps = near.agg(F.max("n")).first()[0] or 0, 1
    while most >= least * ratio ** (steps + 1):
        steps += 1
    for _ in range((steps - 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
