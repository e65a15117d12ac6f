"""Cutting lineage: intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from epiframe.sources.tables import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Later steps then read finished files, so a lost executor never sends
    them back past this point.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
