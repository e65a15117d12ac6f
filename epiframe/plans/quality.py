"""Input and output quality checks, per table, per download and per entity."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.columns import coerce_date, missing_or_negative_expr
from epiframe.operators.checks import as_of_column, factor_check, input_checks, range_check
from epiframe.operators.transform import coerce_date_column
from epiframe.plans.panel import clean_panel, growth_factor_7d, incidence_7d, load_reports, standardize

INCIDENCE_LIMITS = (0.0, 2000.0)


def check_input(raw: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """The input rules on the whole feed after renaming ``country`` to
    ``location``: seven result rows."""
    return input_checks(standardize(raw), as_of)


def check_input_as_given(raw: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """The input rules on the feed as landed (only ``date`` coerced): a
    ``country`` feed has no ``location``, so that required rule fails with
    NULL violations and the uniqueness rule is skipped."""
    df = coerce_date_column(raw, "date")
    floats = [c for c, t in df.dtypes if t == "double"]
    df = df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in floats})
    return input_checks(df, as_of)


def check_input_per_download(raw: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """The input rules run on each download (``fetch_id``) alone."""
    return input_checks(standardize(raw), as_of, group_by=["fetch_id"])


def check_incidence_range(incidence: DataFrame, lo: float = INCIDENCE_LIMITS[0],
                          hi: float = INCIDENCE_LIMITS[1]) -> DataFrame:
    return range_check(incidence, "incidencia_7d", lo, hi, "incidence_range")


def check_growth_factor(growth: DataFrame, finite: bool = False) -> DataFrame:
    return factor_check(growth, "factor_crec_7d", finite, "growth_factor")


def input_violation_rows(raw: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Quarantine: one row per (seq, rule) for every rule a landed row
    breaks, ``superseded`` included (a higher ``seq`` exists for its
    location and coerced date).

    The latest ``seq`` per key is an aggregate joined back, not a window:
    a key repeated millions of times would put all its copies in one
    window task, while the join's skewed partitions are split by adaptive
    execution.
    """
    df = rename_country(raw).select(
        "seq", "location", F.col("date").alias("date_text"),
        coerce_date("date").alias("day"),
        F.nanvl("population", F.lit(None).cast("double")).alias("population"),
        F.nanvl("new_cases", F.lit(None).cast("double")).alias("new_cases"),
    )
    latest = df.groupBy("location", "day").agg(F.max("seq").alias("_top"))
    joined = df.join(
        latest,
        df["location"].eqNullSafe(latest["location"]) & df["day"].eqNullSafe(latest["day"]),
    ).select(df["*"], latest["_top"])
    rules = [
        ("missing_location", F.col("location").isNull()),
        ("missing_date", F.col("date_text").isNull()),
        ("invalid_date", F.col("date_text").isNotNull() & F.col("day").isNull()),
        ("future_date", F.col("day") > as_of_column(as_of)),
        ("missing_population", F.col("population").isNull()),
        ("nonpositive_population", F.col("population") <= 0),
        ("negative_cases", F.col("new_cases") < 0),
        ("superseded", F.col("seq") < F.col("_top")),
    ]
    flags = F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(name)) for name, p in rules])
    exploded = joined.select("seq", F.explode(F.array_compact(flags)).alias("rule"), "location", "date_text")
    return exploded.dropDuplicates(["seq", "rule"])


def rename_country(raw: DataFrame) -> DataFrame:
    return raw.withColumnsRenamed({"country": "location"}) if "country" in raw.columns else raw


def input_checks_by_entity(raw: DataFrame) -> DataFrame:
    """Per non-NULL location: rows and the counts behind the input rules."""
    df = standardize(raw).where(F.col("location").isNotNull())
    return df.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("missing_date"),
        F.count_if(F.col("population").isNull()).alias("missing_population"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("date"))).alias("duplicate_surplus"),
        F.count_if(F.col("population") <= 0).alias("nonpositive_population"),
        F.count_if(F.col("new_cases") < 0).alias("negative_cases"),
    )


def output_checks_by_entity(incidence: DataFrame, growth: DataFrame,
                            lo: float = INCIDENCE_LIMITS[0], hi: float = INCIDENCE_LIMITS[1]) -> DataFrame:
    """Per entity of the incidence rows: out-of-range incidences and
    invalid growth factors (NULL or negative; +Infinity passes)."""
    inc = incidence.groupBy("pais").agg(
        F.count(F.lit(1)).alias("incidence_rows"),
        F.count_if((F.col("incidencia_7d") < lo) | (F.col("incidencia_7d") > hi)).alias("incidence_out_of_range"),
    )
    gro = growth.groupBy("pais").agg(
        F.count(F.lit(1)).alias("growth_rows"),
        F.count_if(missing_or_negative_expr(F.col("factor_crec_7d"))).alias("factor_invalid"),
    )
    return inc.join(gro, "pais", "left").select(
        "pais",
        "incidence_rows",
        "incidence_out_of_range",
        F.coalesce("growth_rows", F.lit(0)).cast("bigint").alias("growth_rows"),
        F.coalesce("factor_invalid", F.lit(0)).cast("bigint").alias("factor_invalid"),
    )


def run_check_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_input(load_reports(spark, data_dir))


def run_check_input_as_given(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_input_as_given(load_reports(spark, data_dir))


def run_check_input_per_download(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_input_per_download(load_reports(spark, data_dir))


def run_check_incidence_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_incidence_range(incidence_7d(clean_panel(load_reports(spark, data_dir))))


def run_check_growth_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_growth_factor(growth_factor_7d(clean_panel(load_reports(spark, data_dir))))


def run_input_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows, written to their own table and read back."""
    from epiframe.sources.publish import materialize

    return materialize(input_violation_rows(load_reports(spark, data_dir)), "input-violations")


def run_input_checks_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_checks_by_entity(load_reports(spark, data_dir))


def run_output_checks_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiframe.sources.publish import materialize

    clean = materialize(clean_panel(load_reports(spark, data_dir), entities=None), "clean-panel")
    return output_checks_by_entity(incidence_7d(clean), growth_factor_7d(clean))
