"""Mixing sources to target weights.

Each source gets a word budget by its weight. Within a source, documents
are ordered by a random key made from a hash; running sums of their sizes
over that order say where the budget runs out, after as many whole passes
over the source as fit. The order is split into ranges of the key that are
summed apart and then joined up, so no source is ever sorted in one task,
and texts never move: only the cut of each source is carried back to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.storage import stored
from epiframe.sources.tables import read_table

RANGE_ROWS = 4096
KEY_BITS = 62


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def budgets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``(source, source_size, weight)`` rows.

    The targets share the total size by weight, but none exceeds
    ``max_epochs`` times its source; what such sources leave is shared by
    the others, again by weight. Sources are filled in the order in which
    they run out, which gives that fixed point in one pass. The table has
    one row per source, so it is small.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_limit = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    # the level rises while full sources are set aside and falls once others are
    levels = sources.withColumn("_level", level)
    return levels.withColumn("target", F.least(cap, F.max("_level").over(everything) * F.col("weight"))).drop("_level")


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the given weights in turn, sources in code point order, NULL last."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int")))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Say how many words of each document a weighted mix takes.

    ``weights(source, weight)`` holds positive weights, 1, 2 and 3 in turn
    by default. Returns the columns of ``docs`` followed by ``size``,
    ``source_size``, ``target`` and ``taken``; columns of ``docs`` with
    these names are replaced. ``taken`` counts repeats: a document is taken
    whole in each full pass, and the document on the cut gives just the
    words that the budget still lacks, so a source's sum is its target up to
    rounding. The choice depends on the rows and ``seed`` alone. A NULL
    source is a source of its own, an empty or NULL text has size 0, equal
    rows share what is taken of them, and a source without a weight gives
    nothing.
    """
    size, key = word_count(F.col(text_col)), F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 64 - KEY_BITS)
    source = F.struct(F.col(source_col).alias("source"))  # NULL equals NULL inside a struct
    plain = docs.drop("size", "source_size", "target", "taken")
    keyed = stored(plain.select(source.alias("_in"), size.alias("size"), key.alias("_key")), "mix-keys")
    sources = keyed.groupBy("_in").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows")).withColumn("source", F.col("_in.source"))
    if weights is None:
        weighted = rotating_weights(sources)
    else:
        weighted = sources.join(weights.select(F.struct("source").alias("_in"), "weight"), "_in")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    goals = stored(
        budgets(weighted, max_epochs).select("_in", "source_size", "target", "_rows", passes.alias("_passes"), rest.alias("_rest")), "mix-budgets"
    )

    part = F.floor(F.col("_key") / F.lit(float(1 << KEY_BITS)) * F.ceil(F.col("_rows") / RANGE_ROWS))
    placed = keyed.join(goals.select("_in", "_rows"), "_in").select("_in", "_key", "size", part.alias("_range"))
    within = placed.withColumn("_upto", F.sum("size").over(Window.partitionBy("_in", "_range").orderBy("_key")))
    earlier = Window.partitionBy("_in").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_in", "_range").agg(F.sum("size").alias("_sum")).withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    crossed = ranges.join(goals.select("_in", "_rest"), "_in").where("_before < _rest AND _rest <= _before + _sum")
    reached = within.join(crossed.select("_in", "_range", "_before", "_rest"), ["_in", "_range"])
    ends = reached.groupBy("_in", "_key").agg(
        F.sum("size").alias("_both"), F.max(F.col("_before") + F.col("_upto")).alias("_end"), F.first("_rest").alias("_rest")
    )
    begin = F.col("_end") - F.col("_both")
    cuts = ends.where((begin < F.col("_rest")) & (F.col("_rest") <= F.col("_end"))).select(
        "_in", F.col("_key").alias("_cut"), ((F.col("_rest") - begin) / F.col("_both")).alias("_part")
    )
    plan = stored(goals.join(cuts, "_in", "left").drop("_rows", "_rest"), "mix-cuts")

    on_cut = F.round(F.col("size") * F.col("_part"))
    last = F.when(F.col("_key") < F.col("_cut"), F.col("size")).when(F.col("_key") == F.col("_cut"), on_cut).otherwise(0)
    taken = F.coalesce(F.col("_passes") * F.col("size") + last, F.lit(0)).cast("long")
    joined = plain.withColumns({"size": size, "_key": key, "_in": source}).join(plan, "_in", "left")
    return joined.select(*plain.columns, "size", "source_size", "target", taken.alias("taken"))


def run_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3 in turn takes of each of ``documents``."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
