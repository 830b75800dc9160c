"""Shopper actions and the two-step pattern rules.

actions: ``seq, user_id, item_id, category_id, behavior, ts (epoch seconds)``;
behaviour values (``pv``, ``cart``, ``fav``, ``buy``) are matched exactly.
rules: ``valid_from (epoch seconds), first_behavior, second_behavior``; the
active rule at a moment is the one with the greatest ``valid_from`` not after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources._read import read_table

BEHAVIORS_SCHEMA = "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT"
# Timestamps count microseconds in 64 bits.
MAX_EPOCH_S = (2**63 - 1) // 1_000_000
PATTERNS_SCHEMA = "valid_from BIGINT, first_behavior STRING, second_behavior STRING"


def read_behaviors(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, BEHAVIORS_SCHEMA, fmt)


def read_patterns(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, PATTERNS_SCHEMA, fmt)


def actions_in_lines(lines: DataFrame) -> DataFrame:
    """Typed actions from ``line`` = ``user_id,item_id,category_id,behavior,ts``, unquoted, or the
    ``reason`` why a line is rejected. Only ``category_id`` may be empty."""
    parts = F.split("line", ",", -1)
    whole = lambda i, kind: F.when(F.get(parts, i).rlike(r"^-?[0-9]+\z"), F.get(parts, i).try_cast(kind))
    fields = lines.select(
        "*", whole(0, "bigint").alias("user_id"), whole(1, "bigint").alias("item_id"), whole(2, "int").alias("category_id"),
        F.get(parts, 3).alias("behavior"), whole(4, "bigint").alias("_ts"),
    )
    reason = (
        F.when(F.size(parts) != 5, "not five fields")
        .when(F.col("user_id").isNull() | F.col("item_id").isNull(), "bad user_id or item_id")
        .when(F.col("category_id").isNull() & (F.get(parts, 2) != ""), "bad category_id")
        .when(F.col("_ts").isNull() | (F.abs("_ts") > MAX_EPOCH_S), "bad ts")
    )
    return fields.withColumn("reason", reason).select(
        *lines.columns, "user_id", "item_id", "category_id", "behavior",
        F.when(F.abs("_ts") <= MAX_EPOCH_S, F.timestamp_seconds("_ts")).alias("ts"), "reason",
    )


def typed_behaviors(raw: DataFrame) -> DataFrame:
    """Every row kept as it is, with ``ts`` as a timestamp (late and wild times too)."""
    return raw.select(
        "seq", "user_id", "item_id", "category_id", "behavior", F.timestamp_seconds("ts").alias("ts")
    )
