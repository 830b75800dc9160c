"""Keyed running results in arrival order, one output row per input row.

All are built on :func:`eventide.operators.scan.running_by_key`, so a hot
symbol or user is processed in bounded slices rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import (
    first_of_key,
    running_by_key,
    running_count,
    running_max,
    running_min,
    running_sum,
)


def running_max_price(ticks: DataFrame, key: str = "symbol") -> DataFrame:
    """Highest price so far per key, with the time and volume of the key's first tick."""
    out = running_by_key(
        ticks,
        [key],
        ["seq"],
        [
            running_max("max_price", F.col("price")),
            first_of_key("first_ts", F.col("ts")),
            first_of_key("first_volume", F.col("volume")),
        ],
    )
    return out.select("seq", key, "max_price", "first_ts", "first_volume")


def running_volume_sum(ticks: DataFrame, key: str = "symbol") -> DataFrame:
    """Cumulative 64-bit volume per key, with the price and time of the key's first tick."""
    out = running_by_key(
        ticks,
        [key],
        ["seq"],
        [
            running_sum("volume_sum", F.col("volume").cast("bigint")),
            first_of_key("first_price", F.col("price")),
            first_of_key("first_ts", F.col("ts")),
        ],
    )
    return out.select("seq", key, "volume_sum", "first_price", "first_ts")


def running_max_by_price(ticks: DataFrame, key: str = "symbol") -> DataFrame:
    """The whole tick with the highest price so far per key; the earliest wins ties.

    The running maximum is taken over ``struct(price, -seq, ...)``, whose
    ordering is exactly "higher price, then smaller seq".
    """
    best = F.struct(
        F.col("price").alias("p"), (-F.col("seq")).alias("neg_seq"), "seq", "price", "ts", "volume"
    )
    out = running_by_key(ticks, [key], ["seq"], [running_max("_best", best)])
    return out.select(
        "seq",
        key,
        F.col("_best.seq").alias("best_seq"),
        F.col("_best.price").alias("best_price"),
        F.col("_best.ts").alias("best_ts"),
        F.col("_best.volume").alias("best_volume"),
    )


def numbered(df: DataFrame, keys: list[str], order: str = "seq", name: str = "row_no") -> DataFrame:
    """Adds the 1-based position of each row within its key, in ``order``."""
    return running_by_key(df, keys, [order], [running_count(name)])


def count_blocks(df: DataFrame, key: str, n: int, value: str = "volume") -> DataFrame:
    """Complete blocks of ``n`` consecutive rows per key: ``key, block_no, last_seq,
    value_sum, rows``; a trailing partial block is left out."""
    blocks = numbered(df, [key]).withColumn("block_no", F.floor((F.col("row_no") - 1) / n) + 1)
    return (
        blocks.groupBy(key, "block_no")
        .agg(
            F.max("seq").alias("last_seq"),
            F.sum(F.col(value).cast("bigint")).alias("value_sum"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("rows") == n)
        .withColumn("block_no", F.col("block_no").cast("bigint"))
    )


def count_window_sum(ticks: DataFrame, n: int = 3, key: str = "symbol") -> DataFrame:
    """Total volume of each complete block of ``n`` ticks per key."""
    return count_blocks(ticks, key, n).select(key, "block_no", "last_seq", F.col("value_sum").alias("volume_sum"))


def count_window_avg(ticks: DataFrame, n: int = 2, key: str = "symbol") -> DataFrame:
    """Integer mean volume of each complete block of ``n`` ticks, truncated toward zero."""
    return count_blocks(ticks, key, n).select(
        key, "block_no", "last_seq", F.expr(f"value_sum div {n}").cast("bigint").alias("avg_volume")
    )


def every_n_rows(ticks: DataFrame, n: int = 100, key: str = "symbol") -> DataFrame:
    """Cumulative volume and highest price per key, reported at every ``n``-th tick."""
    out = running_by_key(
        ticks,
        [key],
        ["seq"],
        [
            running_count("tick_no"),
            running_sum("volume_sum", F.col("volume").cast("bigint")),
            running_max("max_price", F.col("price")),
        ],
    )
    return out.where(F.col("tick_no") % n == 0).select(key, "tick_no", "seq", "volume_sum", "max_price")


def running_min_price(ticks: DataFrame, key: str = "symbol") -> DataFrame:
    """Lowest price so far per key (the mirror of :func:`running_max_price`)."""
    return running_by_key(ticks, [key], ["seq"], [running_min("min_price", F.col("price"))]).select(
        "seq", key, "min_price"
    )
