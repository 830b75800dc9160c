"""Results that wait for event time to pass, over live ticks and keyed lines.

Each micro-batch runs the batch operator on its new rows and on what earlier
batches left open: a symbol's last price and timer, or a window's counts. That
state is a small table with one version per batch, so a replayed batch starts from
the same state and rewrites the same rows. Files come in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import duration_micros
from eventide.operators.alerts import clocked_alerts, with_clock
from eventide.operators.lateness import arrival_counts, count_emissions, with_max_time
from eventide.sources.keyed_lines import KEYED_LINES_SCHEMA, parse_keyed_lines
from eventide.sources.ticks import TICKS_SCHEMA, timed_ticks
from eventide.streaming.common import read_batches, read_stream, run, write_batch
from eventide.streaming.running import carried

ALERTS = "symbol STRING, alert_ts TIMESTAMP"
SYMBOL_STATE = "symbol STRING, seq LONG, price DOUBLE, timer_us LONG, clock_us LONG"
EMISSIONS = "key STRING, window_start TIMESTAMP, row_count LONG, tag STRING"
WINDOW_STATE = "key STRING, window_start TIMESTAMP, on_time LONG, tolerated LONG, emitted LONG, clock_us LONG"


def _clocks(before: DataFrame, batch: DataFrame) -> tuple[int | None, int]:
    """Greatest event time before the batch and after it, in microseconds."""
    was = before.agg(F.max("clock_us")).first()[0]
    now = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
    return was, now if was is None else max(was, now)


def _write_state(state: DataFrame, table_dir: str, batch_id: int) -> None:
    state.write.mode("overwrite").parquet(f"{table_dir}/state/v={batch_id}")


def rising_alerts_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, interval: str = "3s",
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Alerts when a symbol's price has not fallen for ``interval`` of event time, in
    ``<table_dir>/alerts``, written once the clock of all symbols has passed them."""
    us = duration_micros(interval)

    def alert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where("ts IS NOT NULL").persist()
        if not batch.isEmpty():
            before = carried(batch.sparkSession, f"{table_dir}/state", SYMBOL_STATE, batch_id)
            was, now = _clocks(before, batch)
            ticks = with_clock(batch).withColumn("clock_us", F.greatest("clock_us", F.lit(was).cast("long")))
            # A symbol's last price goes first; a second such tick arms its open timer again.
            priced = before.select("symbol", (F.col("seq") - 1).alias("seq"), F.col("clock_us").alias("ts_us"), "price", "clock_us")
            armed = before.where("timer_us IS NOT NULL").select("symbol", "seq", (F.col("timer_us") - us).alias("ts_us"), "price", "clock_us")
            timers = clocked_alerts(ticks.unionByName(priced).unionByName(armed), interval).persist()
            passed = F.unix_micros("alert_ts") < now
            write_batch(timers.where(passed), f"{table_dir}/alerts", batch_id)
            last = batch.select("symbol", "seq", "price").unionByName(before.select("symbol", "seq", "price"))
            last = last.groupBy("symbol").agg(F.max_by("price", "seq").alias("price"), F.max("seq").alias("seq"))
            waiting = timers.where(~passed).select("symbol", F.unix_micros("alert_ts").alias("timer_us"))
            _write_state(last.join(waiting, "symbol", "left").withColumn("clock_us", F.lit(now).cast("long")), table_dir, batch_id)
            timers.unpersist()
        batch.unpersist()

    ticks = timed_ticks(read_stream(spark, source, TICKS_SCHEMA, max_files=max_files))
    return run(ticks.writeStream.foreachBatch(alert), checkpoint_dir, trigger)


def read_alerts(spark: SparkSession, table_dir: str, ended: bool = False) -> DataFrame:
    """Alerts so far; when the feed has ``ended``, those of open timers too."""
    alerts = read_batches(spark, f"{table_dir}/alerts", ALERTS).drop("batch_id")
    if not ended:
        return alerts
    waiting = carried(spark, f"{table_dir}/state", SYMBOL_STATE).where("timer_us IS NOT NULL")
    return alerts.unionByName(waiting.select("symbol", F.timestamp_micros("timer_us").alias("alert_ts")))


def late_updates_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, size: str = "5s", delay: str = "5s", lateness: str = "5s",
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Row counts per key and window in ``<table_dir>/counts``: ``first`` once the
    watermark closes the window, then ``updated`` for each row within ``lateness``.
    Only windows that can still change are carried on."""

    def count(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            before = carried(batch.sparkSession, f"{table_dir}/state", WINDOW_STATE, batch_id)
            was, now = _clocks(before, batch)
            timed = with_max_time(batch, inclusive=False).withColumn("_max_us", F.greatest("_max_us", F.lit(was).cast("long")))
            new = arrival_counts(timed, size, delay, lateness).withColumn("emitted", F.lit(0).cast("long"))
            counts = new.unionByName(before.drop("clock_us")).groupBy("key", "window_start").agg(
                *[F.sum(c).alias(c) for c in ("on_time", "tolerated", "emitted")]
            ).persist()
            # How far the watermark is past the window's last moment; both leave out 1 ms.
            past = F.lit(now - duration_micros(delay) - duration_micros(size)) - F.unix_micros("window_start")
            write_batch(count_emissions(counts.where(past >= 0)), f"{table_dir}/counts", batch_id)
            total = F.col("on_time") + F.col("tolerated")
            kept = counts.where(past < duration_micros(lateness)).withColumn("emitted", F.when(past >= 0, total).otherwise(F.lit(0)))
            _write_state(kept.withColumn("clock_us", F.lit(now).cast("long")), table_dir, batch_id)
            counts.unpersist()
        batch.unpersist()

    rows = parse_keyed_lines(read_stream(spark, source, KEYED_LINES_SCHEMA, max_files=max_files))[0].select("seq", "key", "ts")
    return run(rows.writeStream.foreachBatch(count), checkpoint_dir, trigger)


def read_late_updates(spark: SparkSession, table_dir: str, ended: bool = False) -> DataFrame:
    """Counts emitted so far; when the feed has ``ended``, those of open windows too."""
    counts = read_batches(spark, f"{table_dir}/counts", EMISSIONS).drop("batch_id")
    if not ended:
        return counts
    waiting = carried(spark, f"{table_dir}/state", WINDOW_STATE).where("emitted = 0")
    return counts.unionByName(count_emissions(waiting))
