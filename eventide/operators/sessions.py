"""Activity sessions: spells of a key separated by silence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_session(moments: DataFrame, key: str, gap: int, ts: str = "ts", name: str = "session_ts") -> DataFrame:
    """Adds ``name``, the first time of the session that each moment belongs to.

    ``ts`` is a whole number; a moment more than ``gap`` after the one before it
    starts a session. Give one row per key and time: reduce the rows to moments
    first, and a key's window is bounded by the time span, however hot the key.
    """
    w = Window.partitionBy(key).orderBy(ts)
    before = F.lag(ts).over(w)
    starts = moments.withColumn("_start", F.when(before.isNull() | (F.col(ts) - before > gap), F.col(ts)))
    return starts.withColumn(name, F.max("_start").over(w)).drop("_start")


def open_spans(actions: DataFrame, gap: Column, keys: list[str], buy: str = "buy") -> DataFrame:
    """One span per key and second: ``start`` = ``ts`` (epoch seconds), the latest ``end`` up to
    which its actions keep a session open, ``actions`` and ``buys``."""
    return actions.groupBy(*keys, F.col("ts").alias("start")).agg(
        F.max(F.col("ts") + gap).alias("end"), F.count(F.lit(1)).alias("actions"), F.count_if(F.col("behavior") == buy).alias("buys")
    )


def joined_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans of a key that overlap or touch, joined into one.

    A span starts a new one only after the greatest end of all before it, so a short
    span after a long one doesn't cut it. Joining spans in parts, in any order, and
    then joining the results gives the same.
    """
    w = Window.partitionBy(*keys).orderBy("start")
    reached = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    first = spans.withColumn("_first", F.when(reached.isNull() | (F.col("start") > reached), F.col("start")))
    return (
        first.withColumn("_first", F.max("_first").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_first")
        .agg(F.max("end").alias("end"), F.sum("actions").alias("actions"), F.sum("buys").alias("buys"))
        .withColumnRenamed("_first", "start")
    )


def sessions_of(spans: DataFrame) -> DataFrame:
    """Joined spans as sessions with timestamps."""
    start, end = F.timestamp_seconds("start"), F.timestamp_seconds("end")
    return spans.select("user_id", start.alias("session_start"), end.alias("session_end"), "actions", "buys")


def sessions_by_action(actions: DataFrame, gaps: dict[str, int], gap_seconds: int = 1800) -> DataFrame:
    """Sessions per user in which each action sets how long silence may last after it:
    ``gaps`` by behaviour, else ``gap_seconds``. A session ends at the latest moment up
    to which any of its actions kept it open."""
    gap = F.lit(gap_seconds)
    for behavior, seconds in gaps.items():
        gap = F.when(F.col("behavior") == behavior, seconds).otherwise(gap)
    return sessions_of(joined_spans(open_spans(actions, gap, ["user_id"]), ["user_id"]))
