"""The application log consumed from a message-bus topic.

Needs the Spark Kafka connector on the cluster's classpath. The consumer
settings of the log job are configurable: bootstrap servers, consumer group,
session timeout and poll size (the most records read per trigger, no limit by
default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.logs import parse_log_lines


def kafka_options(
    servers: str,
    topic: str,
    group: str = "eventide-log",
    session_timeout_ms: int = 10_000,
    poll_size: int | None = None,
    starting_offsets: str = "earliest",
) -> dict[str, str]:
    """Source options for one topic; ``poll_size`` bounds records per trigger."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "kafka.group.id": group,
        "kafka.session.timeout.ms": str(session_timeout_ms),
        "startingOffsets": starting_offsets,
    }
    if poll_size is not None:
        options |= {"kafka.max.poll.records": str(poll_size), "maxOffsetsPerTrigger": str(poll_size)}
    return options


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The topic as a stream of Kafka records."""
    return spark.readStream.format("kafka").options(**options).load()


def decode_log_records(records: DataFrame) -> DataFrame:
    """Kafka records (``key, value, topic, partition, offset, timestamp``) to log
    lines: the value is the line text, the record key names the source file
    (topic and partition when there is no key) and offset + 1 numbers the line."""
    return records.select(
        F.coalesce(
            F.col("key").cast("string"), F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"))
        ).alias("file_name"),
        (F.col("offset") + 1).cast("bigint").alias("line_no"),
        F.col("value").cast("string").alias("line"),
    )


def kafka_log_lines(records: DataFrame) -> DataFrame:
    """Parsed log lines from Kafka records (batch or stream)."""
    return parse_log_lines(decode_log_records(records)).select(
        "file_name", "line_no", "ts", "event_type", "raw", "fields"
    )
