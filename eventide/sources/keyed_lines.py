"""Keyed text lines from two feeds: ``channel, seq, arrived_ms, line``.

A line is ``key epoch_ms value`` split on single spaces, untrimmed. It is
valid when it has exactly three fields, ``epoch_ms`` is digits that fit a
BIGINT and a timestamp, and ``value`` digits that fit an INT; commas, doubled or leading spaces,
a missing value, letters or a trailing carriage return make it invalid.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import all_digits
from eventide.sources._read import read_table

# Timestamps count microseconds in 64 bits.
MAX_EPOCH_MS = (2**63 - 1) // 1000
KEYED_LINES_SCHEMA = "channel STRING, seq BIGINT, arrived_ms BIGINT, line STRING"


def read_keyed_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, KEYED_LINES_SCHEMA, fmt)


def checked_lines(raw: DataFrame, sep: str = " ") -> DataFrame:
    """Raw rows with ``key, ts, value``, or with the ``reason`` why a line is rejected."""
    parts = F.split(F.col("line"), re.escape(sep), -1)
    ms_text, value_text = F.get(parts, 1), F.get(parts, 2)
    fields = raw.select(
        "*",
        F.size(parts).alias("_n"),
        F.get(parts, 0).alias("_key"),
        F.when(all_digits(ms_text), ms_text.try_cast("bigint")).alias("_ms"),
        F.when(all_digits(value_text), value_text.try_cast("int")).alias("_value"),
    )
    reason = (
        F.when(F.col("line").isNull() | (F.col("_n") != 3), F.lit("not three fields"))
        .when(F.col("_ms").isNull(), F.lit("bad epoch_ms"))
        .when(F.col("_ms") > MAX_EPOCH_MS, F.lit("epoch_ms beyond timestamps"))
        .when(F.col("_value").isNull(), F.lit("bad value"))
    )
    judged = fields.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return judged.select(
        *raw.columns,
        F.when(valid, F.col("_key")).alias("key"),
        F.when(valid, F.timestamp_millis("_ms")).alias("ts"),
        F.when(valid, F.col("_value")).alias("value"),
        "reason",
    )


def stored_millis(line: Column) -> Column:
    """``epoch_ms`` as a number, also where it is beyond timestamps; null if the line is invalid."""
    parts = F.split(line, " ", -1)
    ms, value = F.get(parts, 1), F.get(parts, 2)
    sound = (F.size(parts) == 3) & all_digits(ms) & all_digits(value) & value.try_cast("int").isNotNull()
    return F.when(sound, ms.try_cast("bigint"))


def parse_keyed_lines(raw: DataFrame, sep: str = " ") -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``; valid is ``channel, seq, arrived_ms, key, ts, value``."""
    checked = checked_lines(raw, sep)
    valid = checked.where(F.col("reason").isNull()).select("channel", "seq", "arrived_ms", "key", "ts", "value")
    return valid, checked.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")


def checked_plain_lines(raw: DataFrame) -> DataFrame:
    """Rows whose ``line`` is just ``key value``: with both, or with the ``reason`` why a line
    is rejected. It is split on single spaces, untrimmed."""
    parts = F.split("line", " ", -1)
    text = F.get(parts, 1)
    value = F.when(all_digits(text), text.try_cast("int"))
    reason = (
        F.when(F.col("line").isNull() | (F.size(parts) != 2), "not two fields")
        .when(F.get(parts, 0) == "", "empty key")
        .when(value.isNull(), "bad value")
    )
    valid = F.col("reason").isNull()
    judged = raw.select("*", reason.alias("reason"), F.get(parts, 0).alias("_key"), value.alias("_value"))
    return judged.select(*raw.columns, F.when(valid, F.col("_key")).alias("key"), F.when(valid, F.col("_value")).alias("value"), "reason")
