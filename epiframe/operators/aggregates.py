"""Summaries: grouped descriptive statistics, categorical value
summaries, trend series and quartiles, and the one-row
whole-table counts a profile is made of (missing, distinct, extremes,
means, date range, predicate counts, duplicates). Each summary is one
aggregate, so Spark combines partial results in every task before the
shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions.columns import round_half_even

QUARTILES = (0.25, 0.5, 0.75)


def describe_by(df: DataFrame, key: str | list[str], col: str) -> DataFrame:
    """Per group: count, mean, sample standard deviation (NULL for a single
    value), min, linearly interpolated quartiles and max of ``col``.

    The quartiles are exact; Spark keeps each group's distinct values and
    their counts, which for a panel is bounded by the days of the series.
    """
    keys = [key] if isinstance(key, str) else key
    c = F.col(col)
    q = F.percentile(c, F.array(*[F.lit(x) for x in QUARTILES]))
    stats = df.where(c.isNotNull()).groupBy(*keys).agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        q.alias("_q"),
        F.max(c).alias("max"),
    )
    return stats.select(
        *keys, "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def describe_values_by(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per group: count, unique, top (most frequent value, lowest on a tie)
    and freq, treating ``col`` as categorical."""
    per_value = df.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(col).alias("v")))
    return per_value.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        best.alias("_best"),
    ).select(key, "count", "unique", F.col("_best.v").alias("top"), (-F.col("_best.neg")).alias("freq"))


def trend_series(df: DataFrame, key: str, x: str, y: str, baseline: float | None = None) -> DataFrame:
    """The data behind a per-group line chart: mean ``y`` per (key, x) over
    rows where both are present, plus a constant reference line."""
    out = df.where(F.col(y).isNotNull() & F.col(x).isNotNull()).groupBy(key, x).agg(F.avg(y).alias(y))
    if baseline is not None:
        out = out.withColumn("baseline", F.lit(float(baseline)))
    return out


def quartiles_by(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per group, the linearly interpolated quartiles of ``col`` (NULL
    dropped). They are exact: Spark keeps each group's distinct values and
    their counts, which for a panel is bounded by the days of the series."""
    return describe_by(df, key, col).select(key, "p25", "p50", "p75")


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    return (c.isNull() | F.isnan(c)) if dict(df.dtypes)[name] in ("double", "float") else c.isNull()


def _numeric(df: DataFrame, cols: Iterable[str] | None) -> list[str]:
    kinds = ("double", "float", "int", "bigint", "smallint", "tinyint", "boolean")
    names = list(cols) if cols is not None else df.columns
    return [c for c in names if dict(df.dtypes)[c] in kinds or dict(df.dtypes)[c].startswith("decimal")]


def null_counts(df: DataFrame) -> DataFrame:
    """One row: missing values (NULL, or NaN in a float column) per column."""
    return df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])


def null_percent(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """One row: percent of missing values per column, 2 decimals, ties to even."""
    return df.agg(*[round_half_even(F.avg(_missing(df, c).cast("double")) * 100).alias(c) for c in cols])


def distinct_counts(df: DataFrame) -> DataFrame:
    """One row: exact distinct non-missing values per column."""
    return df.agg(*[F.count_distinct(F.when(~_missing(df, c), F.col(f"`{c}`"))).alias(c) for c in df.columns])


def numeric_min_max(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """One row: ``min_<c>`` and ``max_<c>`` of the numeric columns,
    booleans as 0/1 and NaN ignored."""
    out = []
    for c in _numeric(df, cols):
        v = F.col(f"`{c}`").cast("double")
        v = F.when(~_missing(df, c), v)
        out += [F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    return df.agg(*out)


def numeric_mean(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """One row: the mean of the present values of each numeric column,
    2 decimals, ties to even."""
    return df.agg(*[
        round_half_even(F.avg(F.when(~_missing(df, c), F.col(f"`{c}`").cast("double")))).alias(c)
        for c in _numeric(df, cols)
    ])


def date_range(df: DataFrame, col: str = "date") -> DataFrame:
    """One row: first and last date."""
    return df.agg(F.min(col).alias("first"), F.max(col).alias("last"))


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row: rows matching each named predicate (NULL counts as false)."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()])


def all_present(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """One row: whether each column is never missing (true on no rows)."""
    return df.agg(*[(F.count_if(_missing(df, c)) == 0).alias(c) for c in cols])


def duplicate_count(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One row: rows beyond the first of each key (NULL equal to NULL)."""
    keys = list(keys)
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("duplicates"))
