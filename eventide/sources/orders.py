"""Shop orders: ``order_id, user_id, order_amount, order_time, category``.

``order_time`` is local text ``yyyy-MM-dd HH:mm:ss:SSS`` (a colon before the
milliseconds) at UTC+8. Rows sharing an ``order_id`` are redelivered copies of
one order and collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import parse_local
from eventide.sources._read import read_table

SHOP_ORDERS_SCHEMA = "order_id STRING, user_id INT, order_amount DOUBLE, order_time STRING, category STRING"
ORDER_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss:SSS"


def read_orders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SHOP_ORDERS_SCHEMA, fmt)


def with_order_time(raw: DataFrame, utc_offset: str = "+08:00") -> DataFrame:
    """Adds ``ts``; text that is not a real time in the exact layout gives null."""
    return raw.withColumn("ts", parse_local(F.col("order_time"), ORDER_TIME_PATTERN, utc_offset))


def parse_orders(raw: DataFrame, utc_offset: str = "+08:00") -> DataFrame:
    """One row per distinct order: ``order_id, user_id, order_amount, ts, category``.

    Copies are equal in every field, so any one represents the order; the
    deduplication is a hash aggregate on ``order_id`` with map-side combine.
    """
    return (
        with_order_time(raw, utc_offset)
        .select("order_id", "user_id", "order_amount", "ts", "category")
        .dropDuplicates(["order_id"])
    )


def paid_orders(raw: DataFrame, utc_offset: str = "+08:00") -> DataFrame:
    """Orders with a parsed time and an amount, each order once. ``amount`` is an
    exact two-place decimal."""
    return (
        parse_orders(raw, utc_offset)
        .where(F.col("ts").isNotNull() & F.col("order_amount").isNotNull())
        .withColumn("amount", F.col("order_amount").cast("decimal(18,2)"))
    )


def counted_orders(raw: DataFrame, utc_offset: str = "+08:00") -> DataFrame:
    """Orders that count towards sales: paid orders with a category."""
    return paid_orders(raw, utc_offset).where(F.col("category").isNotNull())
