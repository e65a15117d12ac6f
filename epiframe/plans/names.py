"""One name for every entity, whatever its spelling in the feed.

Feeds write the same entity in other cases, with other spaces, or with accents
composed differently. Spellings are compared in a normal form, which is computed
for each distinct spelling and never for each report.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.operators.transform import broadcast_bounded
from epiframe.plans.panel import clean_panel, load_reports
from epiframe.sources.publish import materialize, publish, read_published
from epiframe.sources.tables import fresh_dir


def normal_form(name: str) -> str:
    """Composed accents, lower case, and single blanks between words."""
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).lower()).strip()


@F.pandas_udf(T.StringType())
def _normal_forms(names: pd.Series) -> pd.Series:
    return names.map(normal_form)


def spelling_names(raw: DataFrame) -> DataFrame:
    """``(spelling, name)`` for every spelling of ``country``: its entity's
    most frequent spelling, among equals the first in code-point order.
    Copies of a row (equal ``seq``) count once."""
    counts = raw.where("country IS NOT NULL").groupBy(F.col("country").alias("spelling")).agg(F.count_distinct("seq").alias("n"))
    forms = materialize(counts, "spellings").withColumn("form", _normal_forms("spelling"))
    best = F.min(F.struct(-F.col("n"), "spelling")).over(Window.partitionBy("form"))
    return forms.select("spelling", best["spelling"].alias("name"))


def merge_spellings(raw: DataFrame, names: DataFrame) -> DataFrame:
    """``raw`` with every ``country`` replaced by the name its spelling has in ``names``."""
    size = names.agg(F.sum(F.octet_length("spelling") + F.octet_length("name") + 64)).first()[0] or 0
    named = raw.join(broadcast_bounded(names, 1, size), raw["country"] == names["spelling"], "left")
    return named.withColumn("country", F.col("name")).select(*raw.columns)


def panel_with_merged_names(raw: DataFrame, names_dir: str) -> DataFrame:
    """The clean panel of every entity under one name each. The names are published in ``names_dir``."""
    publish(spelling_names(raw), names_dir)
    return clean_panel(merge_spellings(raw, read_published(raw.sparkSession, names_dir)), entities=None)


def run_panel_with_merged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_with_merged_names(load_reports(spark, data_dir), fresh_dir(spark, "entity-names"))
