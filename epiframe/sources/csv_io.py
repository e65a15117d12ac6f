"""CSV sinks and typed readers that round-trip exactly.

Written files have a header row, NULL as an empty field, RFC 4180
quoting (a quote inside a field is doubled) and no trimming of outer
spaces. Doubles are written in Java's shortest round-trip form, so
``Infinity``, ``-Infinity`` and every finite value read back bit for bit
with a DOUBLE schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None) -> None:
    """Write ``df`` as a folder of CSV part files with a header each, in a
    subfolder for each value of ``partition_by`` when given."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: T.StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a fixed schema."""
    opts = dict(CSV_OPTIONS)
    # only an unquoted empty field is NULL; a quoted one is an empty string
    opts.update({"nullValue": "\0", "emptyValue": ""})
    opts.update({"mode": "PERMISSIVE", "positiveInf": "Infinity", "negativeInf": "-Infinity", "nanValue": "NaN"})
    return spark.read.schema(schema).options(**opts).csv(path)
