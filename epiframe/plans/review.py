"""Review of the published metrics: per-entity statistics, trend data and
extreme rows, read back from the metrics' CSV files as a reviewer would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.columns import inf_to_null
from epiframe.operators.aggregates import describe_by, describe_values_by, quartiles_by, trend_series
from epiframe.operators.transform import rows_negative
from epiframe.plans.panel import clean_panel, growth_factor_7d, incidence_7d, load_reports
from epiframe.sources.csv_io import read_csv_typed, write_csv
from epiframe.sources.tables import fresh_dir

INCIDENCE_SCHEMA = "fecha DATE, pais STRING, incidencia_7d DOUBLE"
GROWTH_SCHEMA = "semana_fin DATE, pais STRING, casos_semana DOUBLE, factor_crec_7d DOUBLE"
EXTREME_INCIDENCE = (0.0, 1000.0)
NEUTRAL_GROWTH = 1.0


def finite_factors(growth: DataFrame) -> DataFrame:
    """Growth rows with both infinities turned into NULL and NULL dropped."""
    return growth.withColumn("factor_crec_7d", inf_to_null("factor_crec_7d")).where(
        F.col("factor_crec_7d").isNotNull()
    )


def incidence_summary(incidence: DataFrame) -> DataFrame:
    return describe_by(incidence, "pais", "incidencia_7d")


def growth_summary(growth: DataFrame) -> DataFrame:
    return describe_by(finite_factors(growth), "pais", "factor_crec_7d")


def growth_value_summary(growth: DataFrame) -> DataFrame:
    return describe_values_by(finite_factors(growth), "pais", "factor_crec_7d")


def incidence_trend(incidence: DataFrame) -> DataFrame:
    return trend_series(incidence, "pais", "fecha", "incidencia_7d")


def growth_trend(growth: DataFrame) -> DataFrame:
    return trend_series(finite_factors(growth), "pais", "semana_fin", "factor_crec_7d", NEUTRAL_GROWTH)


def incidence_extremes(incidence: DataFrame, lo: float = EXTREME_INCIDENCE[0],
                       hi: float = EXTREME_INCIDENCE[1]) -> DataFrame:
    """Incidences below ``lo`` or above ``hi`` (NULL dropped)."""
    c = F.col("incidencia_7d")
    return incidence.where(c.isNotNull() & ((c < lo) | (c > hi)))


def growth_extremes(growth: DataFrame) -> DataFrame:
    """Finite negative growth factors."""
    return rows_negative(finite_factors(growth), "factor_crec_7d")


def csv_round_trip(df: DataFrame, schema: str, label: str) -> DataFrame:
    """Write ``df`` as CSV under the work folder and read it back typed."""
    path = fresh_dir(df.sparkSession, label)
    write_csv(df, path)
    return read_csv_typed(df.sparkSession, path, schema)


def _published_incidence(spark: SparkSession, data_dir: str, entities=("Ecuador", "Argentina")) -> DataFrame:
    clean = clean_panel(load_reports(spark, data_dir), entities=entities)
    return csv_round_trip(incidence_7d(clean), INCIDENCE_SCHEMA, "incidence-csv")


def _published_growth(spark: SparkSession, data_dir: str, entities=("Ecuador", "Argentina")) -> DataFrame:
    clean = clean_panel(load_reports(spark, data_dir), entities=entities)
    return csv_round_trip(growth_factor_7d(clean), GROWTH_SCHEMA, "growth-csv")


def run_incidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidence_summary(_published_incidence(spark, data_dir))


def run_incidence_summary_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidence_summary(_published_incidence(spark, data_dir, None))


def run_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_summary(_published_growth(spark, data_dir))


def run_growth_summary_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_summary(_published_growth(spark, data_dir, None))


def run_growth_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_value_summary(_published_growth(spark, data_dir))


def run_incidence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidence_trend(_published_incidence(spark, data_dir))


def run_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_trend(_published_growth(spark, data_dir))


def run_incidence_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidence_extremes(_published_incidence(spark, data_dir))


def run_growth_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_extremes(_published_growth(spark, data_dir))


def run_growth_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_panel(load_reports(spark, data_dir), entities=None)
    return csv_round_trip(growth_factor_7d(clean), GROWTH_SCHEMA, "growth-round-trip")


def run_approx_incidence_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = incidence_7d(clean_panel(load_reports(spark, data_dir), entities=None))
    return quartiles_by(inc, "pais", "incidencia_7d")
