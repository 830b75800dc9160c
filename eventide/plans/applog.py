"""Jobs over the application log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import logs, partitioning
from eventide.plans.io import output_dir, table_path, write_and_read, write_table
from eventide.sources import parse_log_lines, read_log_lines

# 2026-05-11 00:00 at UTC+8, the cut-off used by the events_after job.
EVENTS_AFTER_LIMIT_MS = 1778428800000


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log_lines(read_log_lines(spark, table_path(data_dir, "log_lines")))


def parse_event_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = output_dir(spark, "parse_event_log", out_dir)
    return write_and_read(spark, parsed(spark, data_dir), f"{root}/lines")


def event_log_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alive and visit lines to a table each, with that layout's fields named;
    returns the columns that both have."""
    root = output_dir(spark, "event_log_etl", out_dir)
    lines = parsed(spark, data_dir)
    tables = []
    for event_type, names in (("alive", logs.ALIVE_FIELDS), ("visit", logs.VISIT_FIELDS)):
        fields = [F.get("fields", i).alias(name) for i, name in enumerate(names, 2)]
        typed = lines.where(F.col("event_type") == event_type).select("file_name", "line_no", "ts", *fields)
        stored = write_and_read(spark, typed, f"{root}/{event_type}")
        tables.append(stored.select("file_name", "line_no", F.lit(event_type).alias("event_type"), "ts", "tag1", "tag2", "ip"))
    return tables[0].unionByName(tables[1])


def alive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.typed_events(parsed(spark, data_dir), "alive")


def visit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.typed_events(parsed(spark, data_dir), "visit")


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.typed_events(parsed(spark, data_dir), "click")


def widen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.widen_events(parsed(spark, data_dir))


def chat_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.words(parsed(spark, data_dir), "chat", 7)


def running_latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.running_latest(parsed(spark, data_dir))


def window_earliest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.window_earliest(parsed(spark, data_dir), "pay", "5s")


def alive_counts_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.alive_per_server(parsed(spark, data_dir), "1min")


def server_daily_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and new players and the busiest hour per game server and day."""
    return logs.daily_players(parsed(spark, data_dir))


def events_after(spark: SparkSession, data_dir: str, limit_ms: int = EVENTS_AFTER_LIMIT_MS) -> DataFrame:
    return logs.events_after(parsed(spark, data_dir), limit_ms)


def describe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.describe_events(parsed(spark, data_dir))


def route_by_key_class(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 4) -> DataFrame:
    """Lines bucketed by whether their channel tag (field 2) holds a digit, salted
    by file and line; written partitioned by bucket."""
    root = output_dir(spark, "route_by_key_class", out_dir)
    rows = read_log_lines(spark, table_path(data_dir, "log_lines")).select(
        "file_name", "line_no", F.get(F.split("line", "\t", -1), 2).alias("key")
    )
    routed = partitioning.route_by_key_class(rows, "key", ["file_name", "line_no"], n)
    write_table(routed, f"{root}/lines", ["bucket"])
    return routed


def new_player_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advertising click that brought each new player."""
    return logs.player_sources(parsed(spark, data_dir))
