"""News sentiment per symbol: ``seq, symbol, ts_ms, status``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources._read import read_table

SENTIMENTS_SCHEMA = "seq BIGINT, symbol STRING, ts_ms BIGINT, status STRING"


def read_sentiments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SENTIMENTS_SCHEMA, fmt)


def typed_sentiments(raw: DataFrame) -> DataFrame:
    """``seq, symbol, ts, status``; rows without a status carry no information and are dropped."""
    return raw.where(F.col("status").isNotNull()).select(
        "seq", "symbol", F.timestamp_millis("ts_ms").alias("ts"), "status"
    )
