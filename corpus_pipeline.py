"""From raw documents to packed training sequences, stage by stage.

    run(spark, "/data/tables").write.parquet("/data/sequences")

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps,
the last one the packed pieces. Between stages documents are stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.containment import without_leaks
from eventide.llm.language import with_known_language
from eventide.llm.near_duplicates import without_near_duplicates
from eventide.llm.packing import pack
from eventide.llm.private_data import private_spans, redacted
from eventide.llm.storage import stored
from eventide.plans.io import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those that fit no language better than
    another; a missing lang is filled in."""
    return with_known_language(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies, which share four fifths of their shingles."""
    return without_near_duplicates(docs, percent=80)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain items of the benchmark."""
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def private_data_redacted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in texts by its kind, and corrects n_chars if there is one."""
    found = docs.withColumn("__spans", private_spans("text"))
    found = found.withColumn("text", redacted(F.col("text"), F.col("__spans")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("__spans") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", changed)
    return found.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_copies),
    ("benchmark passages", free_of_benchmarks),
    ("personal data", private_data_redacted),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, data_dir)
