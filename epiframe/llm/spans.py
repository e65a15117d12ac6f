"""Where a pattern matches inside a text column, with built-in functions only.

An array is copied whenever it grows, and a place in a text is found by counting
from its beginning. The helpers here gather results in blocks and cut texts from
pieces, so that the work stays in proportion to the text, however many matches it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,match:string>>"
BLOCK = 256  # results gathered in one array before they are joined
PIECE = 1024  # characters


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(items: Column, start: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through ``items`` with a state and join the arrays of type ``kind`` made on the way.

    ``step(state, item)`` returns the next state and an array of new results.
    """

    def within(state: Column, item: Column) -> Column:
        after, new = step(state["now"], item)
        return F.struct(after.alias("now"), F.concat(state["made"], new).alias("made"))

    def block(state: Column, part: Column) -> Column:
        begin = F.struct(state["now"].alias("now"), F.array().cast(kind).alias("made"))
        return once(F.aggregate(part, begin, within), lambda x: F.struct(x["now"].alias("now"), F.concat(state["made"], F.array(x["made"])).alias("made")))

    cut_up = lambda a: F.transform(F.sequence(F.lit(1), F.greatest(F.size(a), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(a, i, F.lit(BLOCK)))
    begin = F.struct(start.alias("now"), F.array().cast(f"array<{kind}>").alias("made"))
    return F.flatten(F.aggregate(once(items, cut_up), begin, block, lambda state: state["made"]))


def match_spans(text: Column, pattern: Column) -> Column:
    """Array of ``(start, end, match)`` of a pattern's matches in code points.

    Matches are leftmost and do not overlap; ``end`` is the place after the
    last character. The texts between the matches say where each begins.
    """
    hits, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    # what follows the last match is a gap without a match
    pairs = F.zip_with(hits, gaps, lambda hit, gap: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size"), hit.alias("match")))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + pair["gap"]
        end = start + pair["size"]
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match")))

    return running(F.filter(pairs, lambda pair: pair["match"].isNotNull()), F.lit(0), SPANS, step)


def pieces(text: Column) -> Column:
    """The text in pieces of equal length, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """What stands between two places of a text given as ``pieces``."""
    first = F.floor(start / PIECE).cast("int")
    near = F.slice(parts, first + 1, F.ceil(end / PIECE).cast("int") - first)
    return F.substring(F.array_join(near, ""), start - first * PIECE + 1, end - start)


def distinct_spans(spans: Column) -> Column:
    """The different elements in order."""
    return once(F.sort_array(spans), lambda a: F.filter(a, lambda x, i: ~F.get(a, i - 1).eqNullSafe(x)))
