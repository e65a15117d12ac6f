"""Projections, filters, predicates and output orderings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import coerce_date, missing_or_negative_expr


BROADCAST_BYTES = 64 << 20


def broadcast_bounded(df: DataFrame, rows: int, row_bytes: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count times an upper
    bound on its row size stays under ``max_bytes``; otherwise leave the
    join to a shuffle, whose skewed partitions adaptive execution splits.

    ``rows`` must come from a cheap, exact count (for a per-file table,
    the number of downloads), never from the data being joined.
    """
    return F.broadcast(df) if rows * row_bytes <= max_bytes else df


def rename_if_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that exist; absent names are ignored.

    A table that already holds a target name as well as its source is
    rejected, since the two columns cannot both become one.
    """
    for old, new in mapping.items():
        if old in df.columns and new in df.columns and old != new:
            raise ValueError(f"input holds both {old!r} and {new!r}")
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def filter_entities(df: DataFrame, col: str, values: Iterable[str] | None) -> DataFrame:
    """Keep rows whose ``col`` equals one of ``values`` exactly (case,
    white space and Unicode form matter). ``values=None`` keeps every
    non-NULL entity. No-op when the column is absent."""
    if col not in df.columns:
        return df
    if values is None:
        return df.where(F.col(col).isNotNull())
    return df.where(F.col(col).isin(list(values)))


def select_existing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order."""
    return df.select(*[c for c in cols if c in df.columns])


def project_as(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename: ``{output_name: input_name}``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is NULL; infinities stay."""
    return df.dropna(subset=list(cols))


def coerce_date_column(df: DataFrame, col: str = "date") -> DataFrame:
    """Coerce a text date column in place; no-op when absent or already a date."""
    if col not in df.columns:
        return df
    if dict(df.dtypes)[col] == "date":
        return df
    return df.withColumn(col, coerce_date(col))


def rows_out_of_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows outside the closed range [lo, hi]; NULL values are not returned."""
    return df.where(~F.col(col).between(lo, hi))


def rows_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is below zero."""
    return df.where(F.col(col) < 0)


def rows_missing_or_negative(df: DataFrame, col: str) -> DataFrame:
    return df.where(missing_or_negative_expr(F.col(col)))


def sort_by_date(df: DataFrame, date: str = "date", entity: str = "location") -> DataFrame:
    """The clean panel's output order: date ascending, NULL last, then entity."""
    return df.orderBy(F.asc_nulls_last(date), F.asc(entity))


def sort_by_entity_date(df: DataFrame, entity: str = "location", date: str = "date") -> DataFrame:
    """The metrics' output order: entity, then date ascending with NULL last."""
    return df.orderBy(F.asc(entity), F.asc_nulls_last(date))


def with_position(df: DataFrame, date: str = "date", entity: str = "location") -> DataFrame:
    """Add ``position`` 1..n in clean-panel order (date, NULL last, then entity).

    A global ``row_number`` would pull every row through one task. Instead
    the rows of each date are counted; the per-date table has one row per
    calendar day, so its running total is cheap. Each row's position is its
    date's offset plus its rank among that date's entities. Assumes
    ``(entity, date)`` is unique, which makes the order total.
    """
    per_day = df.groupBy(date).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.asc_nulls_last(date)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        F.col(date).alias("_day"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    in_day = Window.partitionBy(date).orderBy(F.asc(entity))
    numbered = df.join(offsets, df[date].eqNullSafe(offsets["_day"])).withColumn(
        "position", F.col("_offset") + F.row_number().over(in_day)
    )
    return numbered.select(F.col("position").cast("bigint"), *df.columns)
