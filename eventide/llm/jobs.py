"""Ready-made corpus jobs: each reads whole tables under ``data_dir``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import private_data, secrets
from eventide.llm.archives import read_archives, write_archives
from eventide.llm.containment import contaminated_documents
from eventide.llm.fingerprints import fingerprinted_edits
from eventide.llm.language import identified
from eventide.llm.near_duplicates import near_duplicate_groups
from eventide.llm.packing import pack
from eventide.llm.page_text import page_text
from eventide.llm.spans import span_digest
from eventide.llm.storage import stored
from eventide.llm.vector_codes import coded, learned_codebooks
from eventide.plans.io import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, one row for each find."""
    return contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the other
    quarter (``held_out``) shows how well it works."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identified(documents.select("doc_id", "text"), documents.where(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and returns what the archives hold."""
    return read_archives(write_archives(_table(spark, data_dir, "pages"))).drop("url", "payload")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, digest and list of spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    return found.select("doc_id", *span_digest(F.col("spans"), secrets.KINDS))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and their likeness."""
    return fingerprinted_edits(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(_table(spark, data_dir, "documents"), with_ids=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, and which document of each stays."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), percent=85)


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, digest and list of spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", private_data.private_spans("text").alias("spans"))
    return found.select("doc_id", *span_digest(F.col("spans"), private_data.KINDS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = _table(spark, data_dir, "pages").select("page_id", "url", page_text("html").alias("text"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code of every embedding, its error, and the error of all vectors with its label."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = learned_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    codes = stored(coded(vectors, books), "vector_codes")
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
