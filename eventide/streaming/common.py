"""Shared plumbing for streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException


def read_stream(spark: SparkSession, source: str, schema: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Files under ``source`` (a folder or glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(source)


def run(writer: DataStreamWriter, checkpoint_dir: str, trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Start with a checkpoint; by default drain the available input and stop."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own ``batch_id=`` folder, replacing it: a
    replayed batch rewrites the same rows, never adds them twice."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all micro-batches written so far, with their ``batch_id``; no rows
    before the first."""
    schema += ", batch_id LONG"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
