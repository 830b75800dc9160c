"""Jobs over the two keyed text feeds (``left`` and ``right`` channels)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins, lateness, windows
from eventide.plans.io import output_dir, read_route, table_path, write_routed
from eventide.sources import parse_keyed_lines, read_behaviors, read_keyed_lines, read_ticks
from eventide.sources.keyed_lines import checked_lines, checked_plain_lines, stored_millis
from eventide.sources.ticks import checked_ticks

KEYED_COLUMNS = ["channel", "seq", "arrived_ms", "key", "ts", "value"]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid keyed rows of both channels."""
    return parse_keyed_lines(read_keyed_lines(spark, table_path(data_dir, "keyed_lines")))[0]


def _side(df: DataFrame, channel: str) -> DataFrame:
    return df.where(F.col("channel") == channel)


def parse_keyed_lines_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows and quarantined lines written in one pass; returns the typed rows."""
    root = output_dir(spark, "parse_keyed_lines", out_dir)
    rows = checked_lines(read_keyed_lines(spark, table_path(data_dir, "keyed_lines")))
    valid = F.col("reason").isNull()
    checked = rows.select(
        *KEYED_COLUMNS, F.when(~valid, F.col("line")).alias("line"), "reason",
        F.when(valid, F.lit("typed")).otherwise(F.lit("quarantine")).alias("route"),
    )
    write_routed(checked, f"{root}/keyed_lines")
    return read_route(spark, f"{root}/keyed_lines", "typed", KEYED_COLUMNS)


def window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = lines(spark, data_dir)
    return joins.window_join(_side(rows, "left"), _side(rows, "right"), "key", "10s")


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = lines(spark, data_dir)
    return joins.interval_join(_side(rows, "left"), _side(rows, "right"), "key", "-5ms", "10ms")


def window_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = lines(spark, data_dir)
    return joins.window_cogroup(_side(rows, "left"), _side(rows, "right"), "key", "10s")


def window_avg_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_avg(lines(spark, data_dir), ["key"], "value", "1s")


def ingest_time_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 5-second window of arrival time (not event time)."""
    rows = lines(spark, data_dir).withColumn("arrived", F.timestamp_millis("arrived_ms"))
    return (
        windows.with_window(rows, "5s", "arrived")
        .groupBy("key", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("value").cast("bigint")).alias("value_sum"))
    )


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.watermark_audit(lines(spark, data_dir), "5s")


def window_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.window_members(lines(spark, data_dir), "5s", "5s")


def late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.late_updates(lines(spark, data_dir), "5s", "5s", "5s")


def early_firing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.early_firing_sum(lines(spark, data_dir), "key", "value", "1d", "-8h", "5s")


def arrival_window_join(spark: SparkSession, raw: DataFrame, out_dir: str | None = None, size: str = "10s") -> DataFrame:
    """Pairs of the left and right channel for feeds of plain ``key value`` lines, which
    carry no time: both must arrive in the same window. Rejected lines are stored with
    their number and reason."""
    root = output_dir(spark, "arrival_window_join", out_dir)
    rows = checked_plain_lines(raw.select("channel", "seq", "arrived_ms", "line"))
    valid = F.col("reason").isNull()
    write_routed(rows.withColumn("route", F.when(valid, "typed").otherwise("quarantine")), f"{root}/lines")
    typed = read_route(spark, f"{root}/lines", "typed", ["channel", "seq", "key", F.timestamp_millis("arrived_ms").alias("ts"), "value"])
    return joins.window_join(_side(typed, "left"), _side(typed, "right"), "key", size)


def watermark_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each feed that would come too late under a watermark delay of 0, 5 and 60
    seconds, to choose the delay of a live job."""
    ticks = checked_ticks(read_ticks(spark, table_path(data_dir, "ticks"))).select("seq", F.unix_seconds("_ts").alias("at"))
    actions = read_behaviors(spark, table_path(data_dir, "behaviors")).select("seq", F.col("ts").alias("at"))
    keyed = read_keyed_lines(spark, table_path(data_dir, "keyed_lines")).select("seq", stored_millis(F.col("line")).alias("at"))
    feeds = [("ticks", ticks, 1), ("behaviors", actions, 1), ("keyed_lines", keyed, 1000)]
    rows = [df.select(F.lit(name).alias("feed"), "seq", "at", F.lit(unit).alias("per_second")) for name, df, unit in feeds]
    return lateness.delay_report(rows[0].unionByName(rows[1]).unionByName(rows[2]).where("at IS NOT NULL"), [0, 5, 60])
