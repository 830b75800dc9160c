"""Jobs over shopper actions and the pattern rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import baskets, behavior, partitioning, sessions
from eventide.plans.io import output_dir, table_path, write_and_read, write_table
from eventide.sources import read_behaviors, read_patterns, typed_behaviors


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_behaviors(spark, table_path(data_dir, "behaviors"))


def ingest_behaviors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed action table (``ts`` as a timestamp), every row kept."""
    root = output_dir(spark, "ingest_behaviors", out_dir)
    return write_and_read(spark, typed_behaviors(_actions(spark, data_dir)), f"{root}/behaviors")


def running_behavior_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = output_dir(spark, "running_behavior_count", out_dir)
    return write_and_read(spark, behavior.running_behavior_count(_actions(spark, data_dir)), f"{root}/counts")


def pattern_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = output_dir(spark, "pattern_matches", out_dir)
    rules = read_patterns(spark, table_path(data_dir, "behavior_patterns"))
    return write_and_read(spark, behavior.match_pattern(_actions(spark, data_dir), rules), f"{root}/matches")


def time_to_first_buy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = output_dir(spark, "time_to_first_buy", out_dir)
    return write_and_read(spark, behavior.time_to_first_buy(_actions(spark, data_dir)), f"{root}/first_buy")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.user_sessions(_actions(spark, data_dir), 1800)


def daily_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many shoppers viewed, then chose, then bought."""
    return behavior.conversion_funnel(_actions(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new shoppers come back after so many days."""
    return behavior.visitor_retention(_actions(spark, data_dir))


def hourly_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.hourly_counts(typed_behaviors(_actions(spark, data_dir)), "1h")


def hot_items_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.hot_items(typed_behaviors(_actions(spark, data_dir)), "1h", "5min", 3)


def rebalance_behaviors(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 4) -> DataFrame:
    """The action table spread round-robin and written as ``n`` partitions (``share=0`` and on)
    of near-equal size, a large one by several tasks; returns the rebalanced rows."""
    root = output_dir(spark, "rebalance_behaviors", out_dir)
    balanced = partitioning.rebalance(_actions(spark, data_dir), n)
    write_table(balanced.withColumn("share", partitioning.share(n)), f"{root}/behaviors", ["share"])
    return balanced


def sessions_by_action_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions in which two hours may pass after something went into the cart or
    favourites, and half an hour after anything else."""
    return sessions.sessions_by_action(_actions(spark, data_dir), {"cart": 7200, "fav": 7200})


def items_wanted_together(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs of items that the same shoppers want, for bundles. Wants are stored first, as
    several steps read them."""
    root = output_dir(spark, "items_wanted_together", out_dir)
    wants = baskets.sized_wants(baskets.wanted_items(_actions(spark, data_dir)))
    return baskets.wanted_together(write_and_read(spark, wants, f"{root}/wants"))
