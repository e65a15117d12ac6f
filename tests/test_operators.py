"""Single-purpose operators on small made-up tables with missing values,
NaN, repeated keys and absent columns."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from epiframe.operators import aggregates as agg

ROWS = [
    ("A", dt.date(2021, 1, 1), 5.0, 100.0),
    ("A", dt.date(2021, 1, 1), -1.0, 0.0),
    (None, None, math.nan, None),
    (None, None, 2.0, -5.0),
    ("B", dt.date(2030, 1, 1), None, 10.0),
]
SCHEMA = "location string, date date, new_cases double, population double"


def _table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_whole_table_counts(spark):
    df = _table(spark)
    assert null_row(agg.null_counts(df)) == {"location": 2, "date": 2, "new_cases": 2, "population": 1}
    assert null_row(agg.distinct_counts(df)) == {"location": 2, "date": 2, "new_cases": 3, "population": 4}
    assert null_row(agg.null_percent(df, ["new_cases"])) == {"new_cases": 40.0}
    assert null_row(agg.duplicate_count(df, ["location", "date"])) == {"duplicates": 2}
    assert null_row(agg.all_present(df, ["location"])) == {"location": False}
    mm = null_row(agg.numeric_min_max(df))
    assert (mm["min_new_cases"], mm["max_new_cases"]) == (-1.0, 5.0)
    assert null_row(agg.numeric_mean(df, ["new_cases"])) == {"new_cases": 2.0}
    assert null_row(agg.date_range(df)) == {"first": dt.date(2021, 1, 1), "last": dt.date(2030, 1, 1)}
    assert null_row(agg.count_where(df, {"neg": F.col("new_cases") < 0})) == {"neg": 1}


def null_row(df):
    return df.first().asDict()


def verdicts(df):
    return [(r.check_name, r.column_name, r.passed, r.severity, r.violations) for r in df.collect()]
