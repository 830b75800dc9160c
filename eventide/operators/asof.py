"""Backward as-of lookups: the latest fact of a key at or before a time.

Rows are reduced to one per key and time before they are ordered, so a key's
window is bounded by the time span and not by the number of its rows. No side
is broadcast, because both grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at(moments: DataFrame, facts: DataFrame, key: str, value: str) -> DataFrame:
    """``moments`` with ``value`` of the same key's fact with the greatest ``ts`` at
    or before theirs; null if there is none. A fact never expires.

    ``facts`` holds one row ``key, ts, value`` per key and time, none of them null.
    """
    both = moments.withColumn("_side", F.lit(1)).unionByName(
        facts.select(key, "ts", value, F.lit(0).alias("_side")), allowMissingColumns=True
    )
    w = Window.partitionBy(key).orderBy("ts", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn(value, F.last(value, ignorenulls=True).over(w))
    return found.where(F.col("_side") == 1).drop("_side")


def with_latest_status(
    moments: DataFrame, statuses: DataFrame, key: str = "symbol", status: str = "status", out: str = "media_status"
) -> DataFrame:
    """``moments`` (one row per key and ``ts``) that have a status, with it as ``out``;
    of statuses at the same time the one with the greatest ``seq`` holds."""
    facts = statuses.where(F.col(key).isNotNull()).groupBy(key, "ts").agg(F.max_by(status, "seq").alias(out))
    return latest_at(moments.where(F.col(key).isNotNull()), facts, key, out).where(F.col(out).isNotNull())


def enrich_latest(
    events: DataFrame, statuses: DataFrame, key: str = "symbol", status: str = "status", out: str = "media_status"
) -> DataFrame:
    """Events with ``out`` = the latest status of their key at or before their time;
    events without one are dropped. Both sides carry ``key, ts``, statuses ``seq`` too.

    The status is looked up once per key and time, then joined back on both.
    """
    known = with_latest_status(events.select(key, "ts").distinct(), statuses, key, status, out)
    return events.join(known, [key, "ts"]).select(*events.columns, out)
