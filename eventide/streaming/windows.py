"""OHLC bars over ticks read as a stream: late ticks are dropped, or correct their bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import duration_micros
from eventide.operators.partitioning import gathered, tasks_for
from eventide.operators.windows import with_window
from eventide.sources.ticks import TICKS_SCHEMA, valid_ticks
from eventide.streaming.common import read_batches, read_stream, run, write_batch

BAR = ["symbol", "window_start", "window_end"]
PARTS_SCHEMA = (
    "symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, first_seq LONG, open DOUBLE, high DOUBLE, low DOUBLE, "
    "last_seq LONG, close DOUBLE, tick_count LONG, last_ts TIMESTAMP"
)


def ohlc_bars_stream(ticks: DataFrame, size: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    """OHLC bars per symbol with a bounded-disorder watermark; in append mode a
    bar is written once, when the watermark passes its window's end. Rows
    arriving after that are dropped by the watermark."""
    return (
        ticks.withWatermark("ts", delay)
        .withColumn("window", F.window("ts", size))
        # Else the tasks that read files would hold nearly all their ticks to combine them.
        .repartition("symbol", "window")
        .groupBy("symbol", "window")
        .agg(
            F.min_by("price", "seq").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "seq").alias("close"),
            F.count(F.lit(1)).alias("tick_count"),
        )
        .select(
            "symbol",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "open", "high", "low", "close", "tick_count",
        )
    )


def ohlc_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Appends closed bars to ``table_dir``.

    The first start settles how many tasks share the open bars, for good; the ticks that
    wait at ``source`` by then decide it, if they need more than Spark's own number.
    """
    bars = ohlc_bars_stream(valid_ticks(read_stream(spark, source, TICKS_SCHEMA, max_files=max_files)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks_for(read_batches(spark, source, TICKS_SCHEMA)) or before)
    try:
        return run(bars.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint_dir, trigger)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def complete_bars_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, size: str = "5s",
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Bars that no tick is too late for.

    Each micro-batch writes what it adds to its bars, and :func:`read_bars` merges
    the parts. So the stream keeps no state, and neither the order of the batches
    nor a replay changes a bar.
    """

    def write(ticks: DataFrame, batch_id: int) -> None:
        parts = gathered(with_window(ticks, size), *BAR[:2]).groupBy(*BAR).agg(
            F.min("seq").alias("first_seq"),
            F.min_by("price", "seq").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max("seq").alias("last_seq"),
            F.max_by("price", "seq").alias("close"),
            F.count(F.lit(1)).alias("tick_count"),
            F.max("ts").alias("last_ts"),
        )
        write_batch(parts, table_dir, batch_id)

    ticks = valid_ticks(read_stream(spark, source, TICKS_SCHEMA, max_files=max_files))
    return run(ticks.writeStream.foreachBatch(write), checkpoint_dir, trigger)


def read_bars(spark: SparkSession, table_dir: str, delay: str = "5s", ended: bool = False) -> DataFrame:
    """Bars whose window's end lies at least ``delay`` behind the latest tick, with all
    late ticks so far; when the stream has ``ended``, the open ones too."""
    parts = read_batches(spark, table_dir, PARTS_SCHEMA)
    if not ended:
        latest = parts.agg(F.max(F.unix_micros("last_ts"))).first()[0] or 0
        parts = parts.where(F.unix_micros("window_end") <= latest - duration_micros(delay))
    return gathered(parts, *BAR[:2]).groupBy(*BAR).agg(
        F.min_by("open", "first_seq").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_seq").alias("close"),
        F.sum("tick_count").alias("tick_count"),
    )
