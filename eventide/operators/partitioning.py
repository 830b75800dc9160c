"""Data distribution: salted key-class buckets and even rebalancing."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 1 << 20


def tasks_for(df: DataFrame, rows: int | None = None) -> int | None:
    """How many tasks share ``rows`` rows made from ``df``, or its own, so that none has many
    more than ``TASK_ROWS``. None if Spark's number of shuffle partitions is enough."""
    tasks = ceil((df.count() if rows is None else rows) / TASK_ROWS)
    return tasks if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to :func:`tasks_for` tasks, or as it is if it is small."""
    tasks = tasks_for(df)
    return df.repartition(tasks, *keys) if tasks else df


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to :func:`tasks_for` tasks, for a group by them. Use it where
    groups are small: tasks that read files would else hold nearly all their rows to combine them."""
    tasks = tasks_for(df)
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def key_class_bucket(key: Column, salt: list[Column], n: int = 4) -> Column:
    """Bucket in ``[0, n)``: keys holding an ASCII digit use the lower half,
    all others (null and empty too) the upper half. Within a half the bucket is
    a hash of ``salt`` columns, so a dominant key is spread evenly and a row
    lands in the same bucket on every run (retries are safe)."""
    if n % 2:
        raise ValueError("n must be even")
    half = n // 2
    base = F.when(F.coalesce(key.rlike("[0-9]"), F.lit(False)), F.lit(0)).otherwise(F.lit(half))
    return (base + F.pmod(F.xxhash64(*salt), F.lit(half))).cast("int")


def route_by_key_class(df: DataFrame, key: str, salt: list[str], n: int = 4) -> DataFrame:
    """Adds ``bucket``, to write the rows partitioned by it: no shuffle, and as many
    tasks as the input has partitions."""
    return df.withColumn("bucket", key_class_bucket(F.col(key), [F.col(c) for c in salt], n))


def rebalance(df: DataFrame, n: int = 4) -> DataFrame:
    """Spreads rows evenly regardless of key skew (round-robin), rows unchanged: over ``n``
    tasks or, so that none has many more than ``TASK_ROWS``, a multiple of ``n``. Store them with
    :func:`share` to get ``n`` equal parts."""
    return df.repartition(n * max(1, ceil(df.count() / n / TASK_ROWS)))


def share(n: int = 4) -> Column:
    """Which of ``n`` equal parts a row of :func:`rebalance` belongs to; a task's rows share one."""
    return F.pmod(F.spark_partition_id(), F.lit(n))
