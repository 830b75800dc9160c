"""Running results over live ticks and actions.

What a symbol carries from batch to batch is one row in a small versioned table;
within a batch the rows go through the sliced scan, so a hot symbol is no single
task. What a shopper carries is a row in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import running
from eventide.operators.scan import running_by_key, running_count
from eventide.sources.behaviors import BEHAVIORS_SCHEMA
from eventide.sources.ticks import TICKS_SCHEMA, valid_ticks
from eventide.streaming.changes import state_before, write_state
from eventide.streaming.common import read_stream, run, write_batch
from eventide.streaming.sales import latest_version, upsert_version

MAX_STATE = "symbol STRING, max_price DOUBLE, first_ts TIMESTAMP, first_volume INT"
PAIR_STATE = "symbol STRING, number LONG, seq LONG, volume LONG"
FIRST = "user_id LONG, started LONG, bought BOOLEAN"


def carried(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """What earlier batches left for batch ``batch_id``, or for the next one."""
    before = latest_version(spark, path, before=batch_id)
    return spark.createDataFrame([], schema) if before is None else before


def running_max_price_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Per tick its symbol's highest price so far, and time and volume of the
    symbol's first tick, in ``<table_dir>/rows``. Files come in arrival order."""

    def extend(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        before = carried(batch.sparkSession, f"{table_dir}/state", MAX_STATE, batch_id)
        before = before.select("symbol", *[F.col(c).alias(f"_{c}") for c in ("max_price", "first_ts", "first_volume")])

        def after_earlier(rows: DataFrame) -> DataFrame:
            kept = [c for c in rows.columns if c not in ("max_price", "first_ts", "first_volume")]
            return rows.join(before, "symbol", "left").select(
                *kept,
                F.greatest("max_price", "_max_price").alias("max_price"),
                F.coalesce("_first_ts", "first_ts").alias("first_ts"),
                F.coalesce("_first_volume", "first_volume").alias("first_volume"),
            )

        symbols = batch.groupBy("symbol").agg(
            F.max("price").alias("max_price"), F.min_by("ts", "seq").alias("first_ts"), F.min_by("volume", "seq").alias("first_volume")
        )
        write_batch(after_earlier(running.running_max_price(batch)), f"{table_dir}/rows", batch_id)
        upsert_version(batch.sparkSession, after_earlier(symbols), f"{table_dir}/state", ["symbol"], batch_id)

    ticks = valid_ticks(read_stream(spark, source, TICKS_SCHEMA, max_files=max_files))
    return run(ticks.writeStream.foreachBatch(extend), checkpoint_dir, trigger)


def pairwise_avg_volume_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Mean volume of every two consecutive ticks of a symbol, once both are there,
    in ``<table_dir>/rows``. A batch or a restart may part the two."""

    def pair(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        last = carried(batch.sparkSession, f"{table_dir}/state", PAIR_STATE, batch_id)
        counted = running_by_key(batch, ["symbol"], ["seq"], [running_count("_n")])
        counted = counted.join(last.select("symbol", F.col("number").alias("_before")), "symbol", "left").select(
            "symbol", (F.coalesce("_before", F.lit(0)) + F.col("_n")).alias("number"), "seq", F.col("volume").cast("long").alias("volume")
        )
        # An odd last tick of earlier batches still waits for its partner.
        waiting = counted.unionByName(last.where(F.col("number") % 2 == 1))
        blocks = waiting.groupBy("symbol", F.floor((F.col("number") + 1) / 2).alias("block_no")).agg(
            F.count(F.lit(1)).alias("_n"), F.max("seq").alias("last_seq"), F.expr("sum(volume) div 2").alias("avg_volume")
        )
        write_batch(blocks.where(F.col("_n") == 2).drop("_n"), f"{table_dir}/rows", batch_id)
        ends = counted.groupBy("symbol").agg(
            F.max("number").alias("number"), F.max("seq").alias("seq"), F.max_by("volume", "seq").alias("volume")
        )
        upsert_version(batch.sparkSession, ends, f"{table_dir}/state", ["symbol"], batch_id)

    ticks = valid_ticks(read_stream(spark, source, TICKS_SCHEMA, max_files=max_files))
    return run(ticks.writeStream.foreachBatch(pair), checkpoint_dir, trigger)


def time_to_first_buy_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Each shopper's seconds from first action to first purchase, reported once."""
    state = f"{checkpoint_dir}/first"

    def report(batch: DataFrame, batch_id: int) -> None:
        before = state_before(batch.sparkSession, state, FIRST, ["user_id"], batch_id)
        is_buy = F.col("behavior") == "buy"
        new = batch.groupBy("user_id").agg(
            F.min_by("ts", "seq").alias("first"), F.min_by("ts", F.when(is_buy, F.col("seq"))).alias("buy"), F.count_if(is_buy).alias("buys")
        )
        users = new.unionByName(before, allowMissingColumns=True).groupBy("user_id").agg(
            F.coalesce(F.max("started"), F.max("first")).alias("started"),
            F.coalesce(F.bool_or("bought"), F.lit(False)).alias("bought"),
            F.max("buy").alias("buy"),
            F.max("buys").alias("buys"),
        ).where("buys IS NOT NULL")
        first_buys = users.where("buys > 0 AND NOT bought")
        write_batch(first_buys.select("user_id", (F.col("buy") - F.col("started")).alias("seconds")), table_dir, batch_id)
        write_state(users.select("user_id", "started", F.expr("bought OR buys > 0").alias("bought")), state, FIRST, ["user_id"], batch_id)

    actions = read_stream(spark, source, BEHAVIORS_SCHEMA, max_files=max_files)
    return run(actions.writeStream.foreachBatch(report), checkpoint_dir, trigger)
