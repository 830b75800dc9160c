"""Joins of live feeds that lose no late row.

Each micro-batch lands its rows in a table of the job, then joins them with what
landed before. Reads of earlier rows are bounded by the times of the new ones.
Replaying a batch rewrites its own folder, so nothing repeats after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import duration_micros
from eventide.operators import joins
from eventide.operators.asof import enrich_latest
from eventide.operators.partitioning import gathered
from eventide.sources.keyed_lines import KEYED_LINES_SCHEMA, parse_keyed_lines
from eventide.sources.sentiments import SENTIMENTS_SCHEMA, typed_sentiments
from eventide.sources.ticks import TICKS_SCHEMA, timed_ticks
from eventide.streaming.common import read_batches, read_stream, run, write_batch

ROWS_SCHEMA = "channel STRING, seq LONG, key STRING, ts TIMESTAMP, value INT"
WINDOW_PAIRS = "key STRING, window_start TIMESTAMP, left_seq LONG, right_seq LONG, left_value INT, right_value INT"
CLOCK_SCHEMA = "channel STRING, last_us LONG"
TICK_ROWS = "seq LONG, symbol STRING, price DOUBLE, ts TIMESTAMP, volume INT"


def _valid_rows(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    lines = read_stream(spark, source, KEYED_LINES_SCHEMA, max_files=max_files)
    return parse_keyed_lines(lines)[0].select("channel", "seq", "key", "ts", "value")


def _side(rows: DataFrame, channel: str) -> DataFrame:
    return rows.where(F.col("channel") == channel)


def _pairs_with_new(join: Callable[[DataFrame, DataFrame], DataFrame], old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs of a left and a right row of which at least one is new."""
    every = old.unionByName(new)
    return join(_side(new, "left"), _side(every, "right")).unionByName(join(_side(old, "left"), _side(new, "right")))


def _between(rows: DataFrame, low_us: int, high_us: int) -> DataFrame:
    """Rows in a range of time; the bounds are literals, so they reach the scan."""
    return rows.where((F.col("ts") >= F.timestamp_micros(F.lit(low_us))) & (F.col("ts") <= F.timestamp_micros(F.lit(high_us))))


def _time_range(rows: DataFrame) -> tuple[int | None, int | None]:
    return tuple(rows.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first())


def interval_join_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, lower: str = "-5ms", upper: str = "10ms",
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Pairs of the left and right channel whose times lie close, in ``<table_dir>/pairs``,
    written as soon as both rows are there."""
    reach = max(abs(duration_micros(lower)), abs(duration_micros(upper)))

    def pair(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        write_batch(batch, f"{table_dir}/rows", batch_id)
        rows = read_batches(s, f"{table_dir}/rows", ROWS_SCHEMA)
        new = rows.where(F.col("batch_id") == batch_id)
        low, high = _time_range(new)
        if low is None:
            return
        old = _between(rows.where(F.col("batch_id") < batch_id), low - reach, high + reach)
        pairs = _pairs_with_new(lambda left, right: joins.interval_join(left, right, lower=lower, upper=upper), old, new)
        write_batch(pairs, f"{table_dir}/pairs", batch_id)

    return run(_valid_rows(spark, source, max_files).writeStream.foreachBatch(pair), checkpoint_dir, trigger)


def _watermark(clock: DataFrame, delay_us: int) -> int:
    """The lower of both channels' watermarks; before all times while one is silent."""
    last = {r["channel"]: r["last_us"] for r in clock.groupBy("channel").agg(F.max("last_us").alias("last_us")).collect()}
    return min(last["left"], last["right"]) - delay_us if {"left", "right"} <= last.keys() else -(2**62)


def window_join_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, size: str = "10s", delay: str = "1min",
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Pairs of the left and right channel that share key and window, in
    ``<table_dir>/pairs``.

    A window's pairs are written once both channels' watermarks, ``delay`` behind
    their greatest times, have passed its end. A row that comes later is paired
    when it comes. :func:`read_window_pairs` reads the result.
    """
    size_us, delay_us = duration_micros(size), duration_micros(delay)

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return joins.window_join(left, right, size=size)

    def pair(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        write_batch(batch, f"{table_dir}/rows", batch_id)
        rows = read_batches(s, f"{table_dir}/rows", ROWS_SCHEMA)
        new = rows.where(F.col("batch_id") == batch_id)
        write_batch(new.groupBy("channel").agg(F.max(F.unix_micros("ts")).alias("last_us")), f"{table_dir}/clock", batch_id)
        clock = read_batches(s, f"{table_dir}/clock", CLOCK_SCHEMA)
        # Windows that start before these moments are closed.
        was, now = (
            (_watermark(c, delay_us) // size_us) * size_us for c in (clock.where(F.col("batch_id") < batch_id), clock)
        )
        closing = rows.where((F.unix_micros("ts") >= was) & (F.unix_micros("ts") < now))
        pairs = join(_side(closing, "left"), _side(closing, "right"))
        late = new.where(F.unix_micros("ts") < was)
        low, high = _time_range(late)
        if low is not None:
            old = _between(rows.where(F.col("batch_id") < batch_id), low - size_us, high + size_us).where(F.unix_micros("ts") < was)
            pairs = pairs.unionByName(_pairs_with_new(join, old, late))
        write_batch(pairs, f"{table_dir}/pairs", batch_id)

    return run(_valid_rows(spark, source, max_files).writeStream.foreachBatch(pair), checkpoint_dir, trigger)


def read_window_pairs(
    spark: SparkSession, table_dir: str, size: str = "10s", delay: str = "1min", ended: bool = False
) -> DataFrame:
    """Pairs of closed windows; when the feeds have ``ended``, those of open ones too.
    Give the ``size`` and ``delay`` of the stream."""
    pairs = read_batches(spark, f"{table_dir}/pairs", WINDOW_PAIRS).drop("batch_id")
    if not ended:
        return pairs
    size_us = duration_micros(size)
    closed = _watermark(read_batches(spark, f"{table_dir}/clock", CLOCK_SCHEMA), duration_micros(delay)) // size_us * size_us
    rows = read_batches(spark, f"{table_dir}/rows", ROWS_SCHEMA).where(F.unix_micros("ts") >= closed)
    return pairs.unionByName(joins.window_join(_side(rows, "left"), _side(rows, "right"), size=size))


def enrich_sentiment_stream(
    spark: SparkSession, ticks_source: str, statuses_source: str, table_dir: str, checkpoint_dir: str,
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Ticks with the latest status of their symbol, from two live feeds.

    A status that comes after its ticks corrects them: each batch looks up its own
    ticks, and again those at or after a symbol's earliest new status.
    :func:`read_enriched` gives each tick as last written.
    """
    ticks = timed_ticks(read_stream(spark, ticks_source, TICKS_SCHEMA, max_files=max_files))
    statuses = typed_sentiments(read_stream(spark, statuses_source, SENTIMENTS_SCHEMA, max_files=max_files))
    both = ticks.withColumn("status", F.lit(None).cast("string")).unionByName(statuses, allowMissingColumns=True)

    def enrich(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        # One pass over the feeds. A file holds rows of one of them, so reading one skips the other's.
        write_batch(batch.where("ts IS NOT NULL OR status IS NOT NULL"), f"{table_dir}/landed", batch_id)
        rows = read_batches(s, f"{table_dir}/landed", f"{TICK_ROWS}, status STRING")
        known, landed = rows.where("status IS NOT NULL").drop("price", "volume"), rows.where("status IS NULL").drop("status")
        since = known.where(F.col("batch_id") == batch_id).groupBy("symbol").agg(F.min("ts").alias("_since"))
        touched = landed.where(F.col("batch_id") == batch_id)
        earliest = since.agg(F.min(F.unix_micros("_since"))).first()[0]
        if earliest is not None:
            old = landed.where((F.col("batch_id") < batch_id) & (F.col("ts") >= F.timestamp_micros(F.lit(earliest))))
            touched = touched.unionByName(old.join(since, "symbol").where(F.col("ts") >= F.col("_since")).drop("_since"))
        write_batch(enrich_latest(touched.drop("batch_id"), known.drop("batch_id")), f"{table_dir}/enriched", batch_id)

    return run(both.writeStream.foreachBatch(enrich), checkpoint_dir, trigger)


def read_enriched(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each enriched tick once, with the status that was written last."""
    rows = read_batches(spark, f"{table_dir}/enriched", TICK_ROWS + ", media_status STRING")
    same = [F.first(c).alias(c) for c in ("symbol", "price", "ts", "volume")]
    # Texts in an aggregate are sorted; rows that are dealt out first are sorted only once.
    return gathered(rows, "seq").groupBy("seq").agg(*same, F.max_by("media_status", "batch_id").alias("media_status"))
