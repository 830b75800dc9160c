"""Resumable ingest of ticks and log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.logs import LOG_LINES_SCHEMA, parse_log_lines
from eventide.sources.ticks import TICKS_SCHEMA, parse_ticks
from eventide.streaming.common import read_stream, run, write_batch


def ingest_ticks_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Typed ticks to ``table_dir`` and rejected rows to ``quarantine_dir``.

    Each micro-batch is parsed once and both outputs are written under the
    batch id, so a restart after a failure neither repeats nor loses rows.
    """
    raw = read_stream(spark, source, TICKS_SCHEMA, max_files=max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            valid, quarantine = parse_ticks(batch)
            write_batch(valid.drop("media_status"), table_dir, batch_id)
            write_batch(quarantine, quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    return run(raw.writeStream.foreachBatch(write), checkpoint_dir, trigger)


def read_batched_table(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    """A table written by per-batch folders, without the batch column."""
    return spark.read.parquet(table_dir).select(*columns)


def ingest_log_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parsed log lines (``file_name, line_no, ts, event_type, fields``) appended
    to a parquet table through the exactly-once file sink."""
    lines = read_stream(spark, source, LOG_LINES_SCHEMA, max_files=max_files)
    parsed = parse_log_lines(lines).select("file_name", "line_no", "ts", "event_type", "fields")
    return run(parsed.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint_dir, trigger)
