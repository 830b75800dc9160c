"""Joins of two keyed feeds in time: window join, interval join, co-group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import duration_micros
from eventide.operators.windows import with_window


def window_join(left: DataFrame, right: DataFrame, key: str = "key", size: str = "10s") -> DataFrame:
    """Every pair of a left and a right row sharing key and tumbling window.

    An equi-join on ``(key, window_start)``: the window bounds how many rows
    of one key meet, so a hot key is split across its windows.
    """
    lw = with_window(left, size).select(
        key, "window_start", F.col("seq").alias("left_seq"), F.col("value").alias("left_value")
    )
    rw = with_window(right, size).select(
        key, "window_start", F.col("seq").alias("right_seq"), F.col("value").alias("right_value")
    )
    return lw.join(rw, [key, "window_start"]).select(
        key, "window_start", "left_seq", "right_seq", "left_value", "right_value"
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "key",
    lower: str = "-5ms",
    upper: str = "10ms",
    bucket: str = "1s",
) -> DataFrame:
    """Pairs with the same key and ``l.ts + lower <= r.ts <= l.ts + upper`` (inclusive).

    Both sides are cut into time buckets; each left row looks only in the
    buckets its range touches, so the join is an equi-join on
    ``(key, bucket)`` plus the exact range test, never a key-only join that
    would pair every row of a hot key.
    """
    lo, hi, b = duration_micros(lower), duration_micros(upper), duration_micros(bucket)
    l_us = F.unix_micros("ts")
    lb = left.select(
        key,
        F.col("seq").alias("left_seq"),
        F.col("ts").alias("left_ts"),
        F.col("value").alias("left_value"),
        F.explode(F.sequence(F.floor((l_us + lo) / b), F.floor((l_us + hi) / b))).alias("_b"),
    )
    rb = right.select(
        key,
        F.col("seq").alias("right_seq"),
        F.col("ts").alias("right_ts"),
        F.col("value").alias("right_value"),
        F.floor(F.unix_micros("ts") / b).alias("_b"),
    )
    cond = (F.unix_micros("right_ts") >= F.unix_micros("left_ts") + lo) & (
        F.unix_micros("right_ts") <= F.unix_micros("left_ts") + hi
    )
    return lb.join(rb, [key, "_b"]).where(cond).select(
        key, "left_seq", "right_seq", "left_ts", "right_ts", "left_value", "right_value"
    )


def window_cogroup(left: DataFrame, right: DataFrame, key: str = "key", size: str = "10s") -> DataFrame:
    """Per key and window, the left values and the right values in arrival order,
    either possibly empty."""
    tagged = left.select(key, "ts", "seq", "value", F.lit(True).alias("_left")).unionByName(
        right.select(key, "ts", "seq", "value", F.lit(False).alias("_left"))
    )
    entry = F.struct("seq", "value")
    grouped = with_window(tagged, size).groupBy(key, "window_start").agg(
        F.collect_list(F.when(F.col("_left"), entry)).alias("_l"),
        F.collect_list(F.when(~F.col("_left"), entry)).alias("_r"),
    )
    return grouped.select(
        key,
        "window_start",
        F.transform(F.array_sort("_l"), lambda e: e["value"]).alias("left_values"),
        F.transform(F.array_sort("_r"), lambda e: e["value"]).alias("right_values"),
    )
