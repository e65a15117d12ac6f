"""Per-entity diagnostics of the feed: coverage, revisions, missing
values, the latest incidence, and failed downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.columns import coerce_date, nan_to_null, round_half_even
from epiframe.plans.panel import clean_panel, incidence_7d, load_reports
from epiframe.sources.tables import read_table


def entity_coverage(clean: DataFrame) -> DataFrame:
    """Per location: its clean rows, first and last dated day, the days the
    span covers and how many of them have no row (gaps stretch the
    row-based windows), and whether it has an undated row."""
    span = F.datediff(F.max("date"), F.min("date")) + 1
    return clean.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        span.cast("bigint").alias("days_spanned"),
        (span - F.count("date")).cast("bigint").alias("missing_days"),
        (F.count_if(F.col("date").isNull()) > 0).alias("undated"),
    )


def revision_changes(raw: DataFrame) -> DataFrame:
    """Per (location, day) reported under two or more distinct ``seq``: the
    number of reports and the first and last reported case counts.

    Copies share a ``seq``, so rows are first reduced to one per ``seq``
    (a shuffle on ``seq``, balanced whatever the key skew); the per-key
    statistics are then ordinary partial aggregates.
    """
    df = raw.select(
        "seq",
        F.col("country").alias("location"),
        coerce_date("date").alias("date"),
        nan_to_null("new_cases").alias("new_cases"),
    ).where(F.col("location").isNotNull() & F.col("date").isNotNull())
    one_per_seq = df.dropDuplicates(["seq"])
    per_key = one_per_seq.groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("new_cases", "seq").alias("first_new_cases"),
        F.max_by("new_cases", "seq").alias("last_new_cases"),
    )
    return per_key.where(F.col("reports") >= 2).withColumn(
        "changed", ~F.col("first_new_cases").eqNullSafe(F.col("last_new_cases"))
    )


def latest_incidence(incidence: DataFrame) -> DataFrame:
    """Each entity's row with the greatest non-NULL ``fecha``."""
    dated = incidence.where(F.col("fecha").isNotNull())
    return dated.groupBy("pais").agg(
        F.max("fecha").alias("fecha"),
        F.max_by("incidencia_7d", "fecha").alias("incidencia_7d"),
    ).select("pais", "fecha", "incidencia_7d")


def null_percent_by_entity(raw: DataFrame) -> DataFrame:
    """Per non-NULL location: landed rows and the percent of them missing
    ``new_cases`` and ``people_vaccinated`` (NULL or NaN), rounded
    half-to-even to 2 decimals."""
    df = raw.select(
        F.col("country").alias("location"),
        nan_to_null("new_cases").alias("new_cases"),
        nan_to_null("people_vaccinated").alias("people_vaccinated"),
    ).where(F.col("location").isNotNull())

    def pct(c: str):
        return round_half_even(F.count_if(F.col(c).isNull()) * F.lit(100.0) / F.count(F.lit(1)))

    return df.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        pct("new_cases").alias("pct_null_new_cases"),
        pct("people_vaccinated").alias("pct_null_people_vaccinated"),
    )


def failed_downloads(fetches: DataFrame) -> DataFrame:
    """Downloads that timed out (NULL status) or got any status but 200."""
    failed = fetches.where(F.col("http_status").isNull() | (F.col("http_status") != 200))
    return failed.select(
        "fetch_id",
        "url",
        "http_status",
        F.when(F.col("http_status").isNull(), F.lit("timeout")).otherwise(F.lit("http_error")).alias("reason"),
    )


def run_entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_coverage(clean_panel(load_reports(spark, data_dir), entities=None))


def run_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_changes(load_reports(spark, data_dir))


def run_latest_incidence_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_incidence(incidence_7d(clean_panel(load_reports(spark, data_dir), entities=None)))


def run_null_percent_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_percent_by_entity(load_reports(spark, data_dir))


def run_failed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_downloads(read_table(spark, data_dir, "fetches"))
