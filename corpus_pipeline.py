"""From raw documents to a training mix, in five stages.

Each stage takes what the one before it kept and is written to the shared work
folder, so a lost executor costs one stage at most. All stages return the
columns of ``documents``; the last adds how much of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.contamination import find_leaks
from epiframe.llm.mixing import mix_sources
from epiframe.llm.near_duplicates import near_duplicates
from epiframe.llm.personal_data import personal_data, redacted
from epiframe.llm.quality import quality
from epiframe.llm.storage import stored
from epiframe.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality(docs).where("kept").select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates.

    Equal rows are kept once; a document without an id is in no group.
    """
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``; one of a single word alone drops none."""
    found = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~F.exists("leaks", lambda leak: ~leak["one_word"])).select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind and count the characters anew."""
    found = personal_data(docs).withColumn("text", redacted(F.col("text"), F.col("spans")))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say how many words of each document the mix takes; leave out those it takes none of."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_copies),
    ("leaks", drop_leaks),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
