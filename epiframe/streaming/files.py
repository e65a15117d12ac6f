"""Panel CSV files parsed as they land.

Downloads land as Parquet files of text lines ``(fetch_id, line_no,
line)``, each file holding every line of the downloads it carries. The
stream picks up only files it has not seen (Spark's file source records
them in the checkpoint), one file per micro-batch by default, and parses
each batch with the same distributed record reader as the batch ingest.
Parsed rows and rejected files are appended per batch id, so a restart
neither reparses a committed file nor loses one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epiframe.plans.ingest import panel_file_rows
from epiframe.sources.batches import append_batch, read_appended

LINES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
ROWS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("people_vaccinated", T.DoubleType()),
        T.StructField("population", T.DoubleType()),
    ]
)
REJECTED_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("reason", T.StringType())])


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def stream_panel_files(lines: DataFrame, fetches: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Parse every landed panel file into ``out_dir/rows`` and list the
    files naming both ``country`` and ``location`` in ``out_dir/rejected``."""
    rows_dir, rejected_dir = os.path.join(out_dir, "rows"), os.path.join(out_dir, "rejected")

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed, rejected = panel_file_rows(batch, fetches)
        append_batch(typed, rows_dir, batch_id)
        append_batch(rejected, rejected_dir, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def parsed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, os.path.join(out_dir, "rows"), ROWS_SCHEMA)


def rejected_files(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, os.path.join(out_dir, "rejected"), REJECTED_SCHEMA)
