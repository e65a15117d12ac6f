"""Column profiles of the clean panel, the landed feed and the snapshot,
each written as a three-column CSV (metrica, columna, valor)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators.profile import approx_distinct_counts, profile_columns, profile_eda
from epiframe.operators.transform import coerce_date_column
from epiframe.plans.panel import clean_panel, load_reports
from epiframe.sources.csv_io import write_csv
from epiframe.sources.publish import materialize
from epiframe.sources.tables import fresh_dir, read_table

PROFILE_CSV_COLUMNS = ("metrica", "columna", "valor")


def write_profile(profile: DataFrame, path: str) -> DataFrame:
    """Compute a profile once, write its first three columns as CSV with a
    header to ``path``, and return the whole profile."""
    done = materialize(profile, "profile")
    write_csv(done.select(*PROFILE_CSV_COLUMNS).coalesce(1), path)
    return done


def _out(spark: SparkSession, label: str) -> str:
    return fresh_dir(spark, label)


def run_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profile_columns(materialize(clean_panel(load_reports(spark, data_dir)), "clean-panel"))
    return write_profile(prof, _out(spark, "profile-columns"))


def run_profile_columns_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profile_columns(materialize(clean_panel(load_reports(spark, data_dir), entities=None), "clean-panel"))
    return write_profile(prof, _out(spark, "profile-columns-all"))


def run_profile_columns_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_profile(profile_columns(load_reports(spark, data_dir)), _out(spark, "profile-raw"))


def run_profile_snapshot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profile_columns(read_table(spark, data_dir, "snapshot_measures"))
    return write_profile(prof, _out(spark, "profile-snapshot"))


def run_profile_eda_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profile_eda(coerce_date_column(load_reports(spark, data_dir), "date"))
    return write_profile(prof, _out(spark, "eda-panel"))


def run_profile_eda_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profile_eda(read_table(spark, data_dir, "snapshot_measures"))
    return write_profile(prof, _out(spark, "eda-snapshot")).select(*PROFILE_CSV_COLUMNS)


def run_approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_counts(load_reports(spark, data_dir))
