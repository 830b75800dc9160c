"""The sales board and per-day category totals over orders read as a stream.

Orders are deduplicated by ``order_id`` in the state store (unbounded, so a
copy arriving at any later time is still recognised). Aggregates run in update
mode. The board stores what each micro-batch changes. The category totals, a few
rows a day, are a versioned table: ``v=<batch_id>`` is the previous version with the
batch's rows replaced. Replaying a batch rewrites the same rows either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from eventide.functions.time import duration_micros
from eventide.operators import sales as board
from eventide.sources.orders import SHOP_ORDERS_SCHEMA, with_order_time
from eventide.streaming.changes import all_rows, newest, period_of, rows_before, write_changes
from eventide.streaming.common import read_stream, run

DAY_US = 86_400_000_000


def counted_order_stream(raw: DataFrame, utc_offset: str = "+08:00") -> DataFrame:
    """Counted orders, each ``order_id`` once across all micro-batches."""
    orders = with_order_time(raw, utc_offset).dropDuplicates(["order_id"])
    return (
        orders.where(F.col("ts").isNotNull() & F.col("category").isNotNull() & F.col("order_amount").isNotNull())
        .withColumn("amount", F.col("order_amount").cast("decimal(18,2)"))
        .withColumn("day_start", F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(DAY_US))))
    )


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest ``v=<n>`` folder under ``root`` (below ``before`` if given)."""
    try:
        versions = spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        versions = versions.where(F.col("v") < before)
    top = versions.agg(F.max("v")).first()[0]
    if top is None:
        return None
    return versions.where(F.col("v") == top).drop("v")


def upsert_version(spark: SparkSession, updates: DataFrame, root: str, keys: list[str], batch_id: int) -> None:
    """Write version ``batch_id``: the previous version with ``updates`` replacing
    rows of the same keys."""
    previous = latest_version(spark, root, before=batch_id)
    merged = updates if previous is None else previous.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{root}/v={batch_id}")


def daily_category_totals_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Per-day category totals (exact decimal, rounded to cents) and distinct
    order counts, kept up to date in ``table_dir``."""
    orders = counted_order_stream(read_stream(spark, source, SHOP_ORDERS_SCHEMA, max_files=max_files))
    totals = orders.groupBy("day_start", "category").agg(
        F.round(F.sum("amount"), 2).cast(board.MONEY).alias("total_amount"),
        F.count(F.lit(1)).alias("order_count"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        upsert_version(batch.sparkSession, batch, table_dir, ["day_start", "category"], batch_id)

    return run(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir, trigger)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return latest_version(spark, table_dir)


INTERVALS = "day_start TIMESTAMP, category STRING, k LONG, amount DECIMAL(38,2), last_ts TIMESTAMP"
BOARD = "day_start TIMESTAMP, as_of TIMESTAMP, total_amount DECIMAL(38,2), top_categories ARRAY<STRING>, top_amounts ARRAY<DECIMAL(38,2)>"


def sales_board_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
    every: str = "5s", max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """The live board over a stream of orders, for :func:`read_board`.

    Sums per day, category and ``every`` are kept in update mode; each batch stores
    those that it changes in ``<table_dir>/intervals``. Of the days that it touches,
    and no others, it reads all sums and writes the snapshots to ``<table_dir>/board``
    anew. So late orders correct every later snapshot of their day.
    """
    e = duration_micros(every)
    orders = counted_order_stream(read_stream(spark, source, SHOP_ORDERS_SCHEMA, max_files=max_files))
    k = F.floor((F.unix_micros("ts") - F.unix_micros("day_start")) / e) + 1
    intervals = (
        orders.groupBy("day_start", "category", k.alias("k"))
        .agg(F.sum("amount").cast(board.MONEY).alias("amount"), F.max("ts").alias("last_ts"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        s, keys = batch.sparkSession, ["day_start", "category", "k"]
        changed = batch.withColumn("period", period_of(F.col("day_start"), DAY_US // 1_000_000)).persist()
        write_changes(changed, f"{table_dir}/intervals", batch_id)
        known = rows_before(s, f"{table_dir}/intervals", INTERVALS, batch_id + 1, changed)
        sums = newest(known, keys).withColumn("ts", F.timestamp_micros(F.unix_micros("day_start") + (F.col("k") - 1) * F.lit(e)))
        snapshots = board.dashboard(board.category_sales(sums.select("ts", "category", "amount"), every), 3)
        write_changes(snapshots.withColumn("period", period_of(F.col("day_start"), DAY_US // 1_000_000)), f"{table_dir}/board", batch_id)
        changed.unpersist()

    return run(intervals.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir, trigger)


def read_board(spark: SparkSession, table_dir: str, delay: str = "5s", ended: bool = False) -> DataFrame:
    """Snapshots up to ``delay`` before the latest order, with all late orders so far; when
    the feed has ``ended``, those of the rest of its days too."""
    snapshots = all_rows(spark, f"{table_dir}/board", BOARD)
    # A day's newest batch holds all of its snapshots.
    latest = snapshots.groupBy("period").agg(F.max("batch_id").alias("batch_id"))
    snapshots = snapshots.join(latest, ["period", "batch_id"]).drop("period", "batch_id")
    if not ended:
        last = all_rows(spark, f"{table_dir}/intervals", INTERVALS).agg(F.max(F.unix_micros("last_ts"))).first()[0] or 0
        snapshots = snapshots.where(F.unix_micros("as_of") <= last - duration_micros(delay))
    return snapshots
