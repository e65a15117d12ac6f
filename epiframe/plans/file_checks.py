"""Checking the structure of downloaded CSV files before they are parsed.

A line lost on the way or a stray quote shifts every record after it, so such a
file is better left out than misread. The checks need a few sums for each file,
and only files that pass them are cut into records and held against their header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.transform import broadcast_bounded
from epiframe.plans.ingest import PANEL_URL
from epiframe.sources.feed_files import ID_BYTES, quote_count, records, select_files, split_fields
from epiframe.sources.publish import materialize, publish, read_published
from epiframe.sources.tables import fresh_dir, read_table

EXCESS_URL = "/snapshots/excess-"


def check_files(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """A row for each download of ``fetches`` with the defects of its ``lines``.

    ``missing_lines`` are numbers that no line has, ``short_records`` and
    ``long_records`` have fewer or more fields than the header. A file without lines,
    with missing ones or with an odd number of quotes has no record counts. Such
    a file is not ``readable``, nor is one whose header names both ``country`` and ``location``.
    """
    n = fetches.count()
    rows = select_files(lines, fetches, n_files=n)
    sums = rows.groupBy("fetch_id").agg(
        F.count("*").alias("lines"), (F.max("line_no") + 1 - F.count("*")).alias("missing_lines"),
        (F.sum(quote_count(F.col("line"))) % 2 == 1).alias("unbalanced_quotes"),
    )
    files = materialize(fetches.select("fetch_id").join(sums, "fetch_id", "left").fillna(0).fillna(False), "file-sums")
    whole = files.where("lines > 0 AND missing_lines = 0 AND NOT unbalanced_quotes").select("fetch_id")

    found = records(rows.join(broadcast_bounded(whole, n, ID_BYTES), "fetch_id", "left_semi"))
    # Without its quoted parts a record has only the commas that separate.
    fields = F.regexp_count(F.regexp_replace("text", '"[^"]*+"', ""), F.lit(",")) + 1
    found = found.withColumn("fields", fields)
    names = split_fields(F.col("text"))
    both = F.array_contains(names, "country") & F.array_contains(names, "location")
    headers = found.where("record_no = 0").select("fetch_id", F.col("fields").alias("width"), both.alias("both"))
    data = found.where("record_no > 0 AND text != ''").select("fetch_id", "fields")
    counts = data.join(broadcast_bounded(headers, n, ID_BYTES), "fetch_id").groupBy("fetch_id").agg(
        F.count("*").alias("records"), F.count_if(F.col("fields") < F.col("width")).alias("short_records"),
        F.count_if(F.col("fields") > F.col("width")).alias("long_records"),
    )
    checked = files.join(headers, "fetch_id", "left").join(counts, "fetch_id", "left")
    count = lambda c: F.when(F.col("width").isNotNull(), F.coalesce(c, F.lit(0))).alias(c)
    return checked.select("fetch_id", "lines", "missing_lines", "unbalanced_quotes", count("records"), count("short_records"),
                          count("long_records"), F.coalesce(~F.col("both"), F.lit(False)).alias("readable"))


def validate_feed_files(lines: DataFrame, fetches: DataFrame, out_dir: str) -> DataFrame:
    """Check every panel and snapshot file that was downloaded, and publish the results and the list of rejected files."""
    wanted = fetches.where((F.col("http_status") == 200) & (F.col("url").contains(PANEL_URL) | F.col("url").contains(EXCESS_URL)))
    publish(check_files(lines, wanted), f"{out_dir}/files")
    checked = read_published(lines.sparkSession, f"{out_dir}/files")
    publish(checked.where("NOT readable"), f"{out_dir}/rejected")
    return checked


def run_validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_feed_files(read_table(spark, data_dir, "feed_lines"), read_table(spark, data_dir, "fetches"), fresh_dir(spark, "file-checks"))
