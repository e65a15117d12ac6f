"""Per-entity window operators and deduplication.

Most windows count rows: a gap in the dates stretches such a window
instead of shortening it. ``rolling_mean_days`` counts calendar days
instead, so a reporting gap shortens the window. Rows are ordered by date
ascending with the NULL-date row last, so that row closes each series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import inf_to_null


def entity_window(key: str, order: str):
    """Rows of one entity, ordered by ``order`` ascending, NULL last."""
    return Window.partitionBy(key).orderBy(F.asc_nulls_last(order))


def rolling_mean(key: str, order: str, c: Column, n: int = 7, min_periods: int = 1) -> Column:
    """Mean of the finite values among the row and the ``n - 1`` rows before
    it; NULL unless at least ``min_periods`` of them have a value."""
    wn = entity_window(key, order).rowsBetween(-(n - 1), 0)
    v = inf_to_null(c)
    return F.when(F.count(v).over(wn) >= min_periods, F.avg(v).over(wn))


def rolling_mean_days(key: str, date_col: str, c: Column, days: int = 7, min_periods: int = 1) -> Column:
    """Mean of the finite values dated within the ``days`` calendar days
    ending on the row's date (that day included) in the same entity; NULL
    unless at least ``min_periods`` of them have a value. The NULL-date row
    only sees itself."""
    day = F.unix_date(F.col(date_col))
    wn = Window.partitionBy(key).orderBy(F.asc_nulls_last(day)).rangeBetween(-(days - 1), 0)
    v = inf_to_null(c)
    return F.when(F.count(v).over(wn) >= min_periods, F.avg(v).over(wn))


def rolling_sum(key: str, order: str, c: Column, n: int = 7, min_periods: int | None = None) -> Column:
    """Sum over the row and the ``n - 1`` rows before it; NULL unless at
    least ``min_periods`` (default ``n``) of those rows hold a value."""
    need = n if min_periods is None else min_periods
    wn = entity_window(key, order).rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(wn) >= need, F.sum(c).over(wn))


def lag_rows(key: str, order: str, c: Column, n: int = 7) -> Column:
    """The value ``n`` rows earlier in the same entity, NULL if none."""
    return F.lag(c, n).over(entity_window(key, order))


def dedup_keep_last(df: DataFrame, keys: Sequence[str], seq: str | Sequence[str] = "seq") -> DataFrame:
    """One whole row per key: the one with the highest ``seq`` (a list of
    columns compares in order, later ones breaking ties).

    NULL keys are equal to each other. Spark plans the ``row_number() == 1``
    filter as a window group limit, which keeps one row per key inside each
    map task before the shuffle, so a key repeated millions of times (a
    republished entity) costs one row per task on the wire.
    No-op when a key column is absent.
    """
    if not set(keys).issubset(df.columns):
        return df
    order = [seq] if isinstance(seq, str) else list(seq)
    w = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
