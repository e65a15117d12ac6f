"""The clean panel and the two rolling metrics.

The clean panel keeps one row per (entity, day): the latest report. The
metrics are row-based windows over each entity's clean rows, so they are
window columns over one shuffle by entity, never self-joins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe import DEFAULT_ENTITIES
from epiframe.functions.columns import nan_to_null, rate_per, ratio_ieee
from epiframe.operators.transform import (
    coerce_date_column,
    filter_entities,
    rename_if_present,
    select_existing,
    sort_by_date,
    with_position,
)
from epiframe.operators.windows import (
    dedup_keep_last,
    entity_window,
    lag_rows,
    rolling_mean,
    rolling_mean_days,
    rolling_sum,
)
from epiframe.sources.publish import materialize
from epiframe.sources.tables import read_table

PANEL_COLUMNS = ("location", "date", "new_cases", "people_vaccinated", "population")
MEASURES = ("new_cases", "people_vaccinated", "population")
RATE_SCALE = 100000
WINDOW_ROWS = 7


def standardize(raw: DataFrame) -> DataFrame:
    """Rename ``country`` to ``location``, coerce ``date`` (exactly
    yyyy-MM-dd naming a real day, else NULL) and turn NaN measures into
    NULL. Columns that are absent are left alone."""
    df = rename_if_present(raw, {"country": "location"})
    df = coerce_date_column(df, "date")
    floats = [c for c, t in df.dtypes if t in ("double", "float")]
    if floats:
        df = df.withColumns({c: nan_to_null(c) for c in floats})
    return df


def clean_panel(
    raw: DataFrame,
    entities: Iterable[str] | None = DEFAULT_ENTITIES,
    seq: str = "seq",
) -> DataFrame:
    """Rename, coerce dates, keep each (location, date)'s highest-``seq``
    report, keep ``entities`` (``None``: every non-NULL entity) and the five
    panel columns. Missing, zero and negative measures stay, and so does
    one NULL-date row per entity.

    Dates are coerced before deduplication, so every unreadable date of an
    entity collapses into its one NULL-date row. The entity filter is
    written after the deduplication; it is on a grouping key, so Spark
    pushes it below the shuffle and into the scan.
    """
    df = standardize(raw)
    df = dedup_keep_last(df, ["location", "date"], seq)
    df = filter_entities(df, "location", None if entities is None else list(entities))
    return select_existing(df, PANEL_COLUMNS)


def daily_incidence(clean: DataFrame, scale: float = RATE_SCALE) -> DataFrame:
    """Daily cases per ``scale`` people, row by row, before any window."""
    return clean.select(
        F.col("date").alias("fecha"),
        F.col("location").alias("pais"),
        rate_per("new_cases", "population", scale).alias("incidencia_diaria"),
    )


def incidence_7d(clean: DataFrame, n: int = WINDOW_ROWS, scale: float = RATE_SCALE) -> DataFrame:
    """Mean of the daily rates over each row and the ``n - 1`` rows before
    it in the same entity; one output row per clean row."""
    for c in ("location", "date", "new_cases", "population"):
        if c not in clean.columns:
            raise ValueError(f"incidence needs column {c!r}")
    rate = rate_per("new_cases", "population", scale)
    return clean.select(
        F.col("date").alias("fecha"),
        F.col("location").alias("pais"),
        rolling_mean("location", "date", rate, n, 1).alias("incidencia_7d"),
    )


def incidence_7d_calendar(clean: DataFrame, days: int = WINDOW_ROWS, scale: float = RATE_SCALE) -> DataFrame:
    """Mean of the daily rates dated within the last ``days`` calendar days
    (the row's own day included) of each entity; one output row per clean
    row. Unlike ``incidence_7d``, a reporting gap does not stretch the
    window back past the week."""
    for c in ("location", "date", "new_cases", "population"):
        if c not in clean.columns:
            raise ValueError(f"incidence needs column {c!r}")
    rate = rate_per("new_cases", "population", scale)
    return clean.select(
        F.col("date").alias("fecha"),
        F.col("location").alias("pais"),
        rolling_mean_days("location", "date", rate, days, 1).alias("incidencia_7d"),
    )


def weekly_case_sums(clean: DataFrame, n: int = WINDOW_ROWS) -> DataFrame:
    """``n``-row case sums (NULL unless all ``n`` rows hold a value) and the
    sum ``n`` rows earlier, for every clean row."""
    for c in ("location", "date", "new_cases"):
        if c not in clean.columns:
            raise ValueError(f"growth needs column {c!r}")
    sums = clean.select(
        "location", "date", rolling_sum("location", "date", F.col("new_cases"), n).alias("casos_semana")
    )
    return sums.select(
        F.col("date").alias("semana_fin"),
        F.col("location").alias("pais"),
        "casos_semana",
        lag_rows("location", "date", F.col("casos_semana"), n).alias("casos_semana_prev"),
    )


def growth_factor_7d(clean: DataFrame, n: int = WINDOW_ROWS) -> DataFrame:
    """This window's case sum over the one ``n`` rows earlier; a zero
    previous sum gives +/-Infinity for a positive/negative current sum and
    NULL for zero. Rows without a sum or a factor are dropped."""
    sums = weekly_case_sums(clean, n)
    return (
        sums.select(
            "semana_fin",
            "pais",
            "casos_semana",
            ratio_ieee(F.col("casos_semana"), F.col("casos_semana_prev")).alias("factor_crec_7d"),
        )
        .dropna(subset=["casos_semana", "factor_crec_7d"])
    )


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_reports")


def run_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel of the default entities, in date-then-entity order."""
    return sort_by_date(clean_panel(load_reports(spark, data_dir)))


def run_clean_panel_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel of every entity, in date-then-entity order."""
    return sort_by_date(clean_panel(load_reports(spark, data_dir), entities=None))


def run_clean_panel_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel of the default entities with an explicit position."""
    clean = materialize(clean_panel(load_reports(spark, data_dir)), "clean-panel")  # read twice to number it
    return with_position(clean).orderBy("position")


def run_incidence_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidence_7d(clean_panel(load_reports(spark, data_dir)))


def run_incidence_7d_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidence_7d(clean_panel(load_reports(spark, data_dir), entities=None))


def run_incidence_7d_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidence_7d_calendar(clean_panel(load_reports(spark, data_dir), entities=None))


def run_growth_factor_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_factor_7d(clean_panel(load_reports(spark, data_dir)))


def run_growth_factor_7d_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_factor_7d(clean_panel(load_reports(spark, data_dir), entities=None))


def run_daily_incidence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_incidence(clean_panel(load_reports(spark, data_dir), entities=None))


def run_weekly_case_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_case_sums(clean_panel(load_reports(spark, data_dir), entities=None))
