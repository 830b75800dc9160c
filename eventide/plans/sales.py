"""Jobs over shop orders: typed orders and the live sales board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import sales
from eventide.plans.io import output_dir, table_path, write_and_read
from eventide.sources import counted_orders, paid_orders, parse_orders, read_orders


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_orders(spark, table_path(data_dir, "shop_orders"))


def ingest_shop_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = output_dir(spark, "ingest_shop_orders", out_dir)
    return write_and_read(spark, parse_orders(_raw(spark, data_dir)), f"{root}/orders")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_sales(counted_orders(_raw(spark, data_dir)), "5s")


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshots(spark, data_dir)


def sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_total(_snapshots(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_categories(_snapshots(spark, data_dir), 3)


def sales_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the category snapshot table, then the total and top-3 board from it."""
    root = output_dir(spark, "sales_dashboard", out_dir)
    snaps = write_and_read(spark, _snapshots(spark, data_dir), f"{root}/category_snapshots")
    return write_and_read(spark, sales.dashboard(snaps, 3), f"{root}/board")


def category_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amounts per category and hour, redelivered copies counted once."""
    return sales.hourly_orders(counted_orders(_raw(spark, data_dir)))


def buyer_rfm_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every buyer scored from 1 to 5 by recency, frequency and amount of orders."""
    root = output_dir(spark, "buyer_rfm_scores", out_dir)
    return sales.rfm_scores(write_and_read(spark, sales.buyers(paid_orders(_raw(spark, data_dir))), f"{root}/buyers"))
