"""The clean panel set beside other facts: vaccination totals carried forward,
mortality snapshots, the delay of reports, and a second source of the same feed.

None of the jobs pairs rows with rows. What holds "up to a day" is a running value
over the entity's rows, and sources are compared in one grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import coerce_date, inf_to_null
from epiframe.operators.aggregates import describe_by
from epiframe.operators.transform import broadcast_bounded
from epiframe.plans.ingest import SNAPSHOT_MEASURES, clean_panel_from_rows, panel_file_rows
from epiframe.plans.panel import clean_panel, load_reports, standardize
from epiframe.sources.feed_files import ID_BYTES
from epiframe.sources.publish import materialize
from epiframe.sources.tables import read_table

PER_PEOPLE = 100000
SECONDS_A_DAY = 86400


def _people() -> Column:
    """The population where it can be one."""
    people = inf_to_null("population")
    return F.when(people > 0, people)


def vaccination_coverage(clean: DataFrame) -> DataFrame:
    """Share of each entity's people with at least one dose, on each dated
    row. The last published total and the last usable population are carried
    forward, and ``as_of_date`` is the day the total was published for. Totals
    that fall or exceed the population stay as published."""
    so_far = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    doses = inf_to_null("people_vaccinated")
    published = F.when(doses.isNotNull(), F.struct(doses.alias("total"), "date"))
    carried = clean.where("date IS NOT NULL").select(
        "location", "date", F.last(published, ignorenulls=True).over(so_far).alias("published"),
        F.last(_people(), ignorenulls=True).over(so_far).alias("people"),
    )
    total = F.col("published.total")
    return carried.select("location", "date", total.alias("people_vaccinated"), F.col("published.date").alias("as_of_date"),
                          (100 * total / F.col("people")).alias("coverage_pct"))


def mortality_against_cases(snapshots: DataFrame, clean: DataFrame) -> DataFrame:
    """Each entity's mortality snapshots beside the cases reported up to their day.

    Snapshots and panel rows of an entity form one series by day, over which
    cases add up and the last usable population is carried forward. A
    snapshot sees the panel row of its own day. Copies of a snapshot count once, and
    one whose day is no real day keeps its deaths but has no cases.
    """
    deaths = [inf_to_null(c).alias(c) for c in ("excess_deaths_per_100k", "confirmed_deaths_per_100k")]
    days = snapshots.dropDuplicates(["entity", "day"]).select("entity", "day", coerce_date("day").alias("date"), *deaths, F.lit(1).alias("kind"))
    cases = clean.where("date IS NOT NULL").select(
        F.col("location").alias("entity"), "date", inf_to_null("new_cases").alias("cases"), _people().alias("people"), F.lit(0).alias("kind")
    )
    so_far = Window.partitionBy("entity").orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, 0)
    series = days.unionByName(cases, allowMissingColumns=True).select(
        "*", F.sum("cases").over(so_far).alias("cases_so_far"), F.last("people", ignorenulls=True).over(so_far).alias("people_then")
    )
    excess, confirmed = F.col("excess_deaths_per_100k"), F.col("confirmed_deaths_per_100k")
    rate = F.when(F.col("date").isNotNull(), PER_PEOPLE * F.col("cases_so_far") / F.col("people_then"))
    return series.where("kind = 1").select("entity", "day", rate.alias("cases_per_100k"), excess, confirmed,
                                           (excess - confirmed).alias("unrecorded_deaths_per_100k"))


def case_completeness_by_delay(raw: DataFrame, fetches: DataFrame) -> DataFrame:
    """How much of each entity's final case count was known a number of days after the report day.

    A report changes the value known of its day by the difference to the value
    known before. These changes are added up by delay, so no table of days times
    delays is made. The delay runs from the report day to the UTC day the download finished;
    reports that came before their day, or without entity, day or download, are left out.
    """
    finished = fetches.select("fetch_id", F.floor(F.unix_seconds("fetched_at") / SECONDS_A_DAY).alias("finished"))
    cases = F.coalesce(inf_to_null("new_cases"), F.lit(0.0))
    reports = standardize(raw).join(broadcast_bounded(finished, fetches.count(), ID_BYTES), "fetch_id")
    reports = reports.select("location", "date", "seq", cases.alias("cases"), (F.col("finished") - F.unix_date("date")).alias("delay_days"))
    reports = reports.where("location IS NOT NULL AND delay_days >= 0")
    known = reports.groupBy("location", "date", "delay_days").agg(F.max(F.struct("seq", "cases")).alias("report"))

    arrivals = Window.partitionBy("location", "date").orderBy("delay_days")
    latest = F.max("report").over(arrivals.rowsBetween(Window.unboundedPreceding, 0))["cases"]
    known = known.select("location", "delay_days", latest.alias("cases"),
                         F.max("report").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))["cases"].alias("before"))
    changes = known.groupBy("location", "delay_days").agg(
        F.sum(F.col("cases") - F.coalesce("before", F.lit(0.0))).alias("change"), F.count_if(F.col("before").isNull()).alias("days")
    )
    every = Window.partitionBy("location")
    by_delay = every.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    sums = changes.select("location", "delay_days", F.sum("days").over(by_delay).alias("days_known"), F.sum("change").over(by_delay).alias("cases_known"))
    final = F.max_by("cases_known", "delay_days").over(every)
    return sums.select("*", final.alias("cases_final")).withColumn("completeness", F.try_divide("cases_known", "cases_final"))


def compare_sources(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Every entity and day of two clean panels, with where it was found and
    whether the case counts agree. Missing dates match, as do missing counts."""
    tagged = feed.select("location", "date", "new_cases", F.lit("feed").alias("source")).unionByName(
        files.select("location", "date", "new_cases", F.lit("files").alias("source"))
    )
    cases = lambda source: F.max(F.when(F.col("source") == source, F.col("new_cases"))).alias(f"new_cases_{source}")
    found = lambda source: F.max(F.col("source") == source).alias(source)
    both = tagged.groupBy("location", "date").agg(cases("feed"), cases("files"), found("feed"), found("files"))
    equal = F.col("new_cases_feed").eqNullSafe(F.col("new_cases_files"))
    status = F.when(~F.col("files"), "only_feed").when(~F.col("feed"), "only_files").when(equal, "equal").otherwise("different")
    return both.select("location", "date", status.alias("status"), "new_cases_feed", "new_cases_files")


def snapshot_summary(snapshots: DataFrame) -> DataFrame:
    """Count, mean, spread and quartiles of each mortality measure of each entity, over its finite values. Copies count once."""
    once = snapshots.dropDuplicates(["entity", "day"]).select("entity", *[inf_to_null(c).alias(c) for c in SNAPSHOT_MEASURES])
    return describe_by(once.unpivot("entity", list(SNAPSHOT_MEASURES), "measure", "value"), ["entity", "measure"], "value")


def run_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return vaccination_coverage(clean_panel(load_reports(spark, data_dir), entities=None))


def run_mortality_against_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_panel(load_reports(spark, data_dir), entities=None)
    return mortality_against_cases(read_table(spark, data_dir, "snapshot_measures"), clean)


def run_case_completeness_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_completeness_by_delay(load_reports(spark, data_dir), read_table(spark, data_dir, "fetches"))


def run_compare_feed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches = read_table(spark, data_dir, "fetches")
    typed, _ = panel_file_rows(read_table(spark, data_dir, "feed_lines"), fetches)
    files = clean_panel_from_rows(materialize(typed, "raw-panel"), fetches, entities=None)
    return compare_sources(clean_panel(load_reports(spark, data_dir), entities=None), files)


def run_snapshot_excess_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_summary(read_table(spark, data_dir, "snapshot_measures"))
