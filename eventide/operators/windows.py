"""Windowed aggregates over event time.

Windows are half-open ``[start, end)``, aligned to the Unix epoch plus an
optional offset. Every aggregate here is mergeable (count, sum, min, max,
min_by/max_by on the arrival number), so Spark plans a partial aggregate on
the map side and ships one row per group and task across the shuffle: hot
keys cost no more than cold ones. Open and close follow arrival order (``seq``),
not event time, because ticks share timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_micros, window_bounds
from eventide.operators.asof import with_latest_status
from eventide.operators.partitioning import tasks_for
from eventide.operators.sessions import with_session


def with_window(df: DataFrame, size: str = "5s", ts: str = "ts", offset: str | int = 0) -> DataFrame:
    """Adds ``window_start`` and ``window_end`` of the tumbling window holding ``ts``."""
    start, end = window_bounds(F.col(ts), size, offset)
    return df.withColumn("window_start", start).withColumn("window_end", end)


def ohlc(ticks: DataFrame, size: str = "5s") -> DataFrame:
    """Per symbol and window: open, high, low, close (arrival order) and tick count."""
    return (
        with_window(ticks, size)
        .groupBy("symbol", "window_start", "window_end")
        .agg(
            F.min_by("price", "seq").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "seq").alias("close"),
            F.count(F.lit(1)).alias("tick_count"),
        )
    )


def vwap(ticks: DataFrame, size: str = "5s") -> DataFrame:
    """Per symbol and window: volume-weighted average price (null for zero volume)
    and the 64-bit volume."""
    vol = F.col("volume").cast("bigint")
    return (
        with_window(ticks, size)
        .groupBy("symbol", "window_start", "window_end")
        .agg(F.sum(F.col("price") * vol).alias("_pv"), F.sum(vol).alias("volume"))
        .select(
            "symbol",
            "window_start",
            "window_end",
            F.try_divide(F.col("_pv"), F.col("volume").cast("double")).alias("vwap"),
            "volume",
        )
    )


def vwap_by_status(ticks: DataFrame, statuses: DataFrame, buckets: list[Column]) -> DataFrame:
    """Per symbol, bucket of time and the status in force: volume, volume-weighted
    average price (null for zero volume) and tick count.

    Ticks are summed per symbol and time before their status is looked up.
    ``buckets`` are named expressions of ``ts``.
    """
    vol = F.col("volume").cast("bigint")
    moments = ticks.groupBy("symbol", "ts").agg(
        F.sum(vol).alias("volume"), F.sum(F.col("price") * vol).alias("_pv"), F.count(F.lit(1)).alias("tick_count")
    )
    known = with_latest_status(moments, statuses).select("*", *buckets)
    names = [c for c in known.columns if c not in moments.columns and c != "media_status"]
    return (
        known.groupBy("symbol", *names, "media_status")
        .agg(F.sum("volume").alias("volume"), F.sum("_pv").alias("_pv"), F.sum("tick_count").alias("tick_count"))
        .select(
            "symbol", *names, "media_status", "volume",
            F.try_divide(F.col("_pv"), F.col("volume").cast("double")).alias("vwap"),
            "tick_count",
        )
    )


def tick_summary(ticks: DataFrame, size: str = "5s", offset: str | int = 0) -> DataFrame:
    """Per symbol and window: last price and time to arrive, and total volume."""
    return (
        with_window(ticks, size, offset=offset)
        .groupBy("symbol", "window_start", "window_end")
        .agg(
            F.max_by("price", "seq").alias("last_price"),
            F.max_by("ts", "seq").alias("last_ts"),
            F.sum(F.col("volume").cast("bigint")).alias("volume"),
        )
    )


def market_summary(ticks: DataFrame, size: str = "5s") -> DataFrame:
    """Per window over all symbols: first symbol to arrive, last price and time, volume."""
    return (
        with_window(ticks, size)
        .groupBy("window_start", "window_end")
        .agg(
            F.min_by("symbol", "seq").alias("first_symbol"),
            F.max_by("price", "seq").alias("last_price"),
            F.max_by("ts", "seq").alias("last_ts"),
            F.sum(F.col("volume").cast("bigint")).alias("volume"),
        )
    )


def window_count(df: DataFrame, size: str = "5s", ts: str = "ts", name: str = "tick_count") -> DataFrame:
    """Rows per window across all keys."""
    return with_window(df, size, ts).groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias(name))


def window_min_max(ticks: DataFrame, size: str = "10s") -> DataFrame:
    """Per symbol and window: highest and lowest price, labelled by the window end."""
    return (
        with_window(ticks, size)
        .groupBy("symbol", "window_end")
        .agg(F.max("price").alias("max_price"), F.min("price").alias("min_price"))
        .select("symbol", "max_price", "min_price", "window_end")
    )


def window_mode(ticks: DataFrame, size: str = "5s", value: str = "price") -> DataFrame:
    """Per symbol and window: the most frequent value; the lowest value wins ties.

    Two hash aggregates: counts per (symbol, window, value), then the arg-max of
    (count, -value) per window. Both combine map-side.
    """
    counts = (
        with_window(ticks, size)
        .groupBy("symbol", "window_start", "window_end", value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counts.groupBy("symbol", "window_start", "window_end").agg(
        F.max_by(F.col(value), F.struct(F.col("_n"), -F.col(value))).alias(f"mode_{value}")
    )


def window_first_row(ticks: DataFrame, size: str = "5s", key: str = "symbol") -> DataFrame:
    """Per key and window: the whole first row to arrive."""
    return (
        with_window(ticks, size)
        .groupBy(key, "window_start")
        .agg(F.min_by(F.struct("seq", "price", "ts", "volume"), "seq").alias("_first"))
        .select(key, "window_start", "_first.seq", "_first.price", "_first.ts", "_first.volume")
    )


def sliding_aggregate(
    df: DataFrame,
    keys: list[str],
    size: str,
    slide: str,
    aggs: dict[str, tuple],
    ts: str = "ts",
    offset: str | int = 0,
    many_keys: bool = False,
) -> DataFrame:
    """Mergeable aggregates over overlapping windows that start every ``slide``, shifted by
    ``offset`` from the epoch.

    ``aggs`` names them: ``("count", None)``, ``(kind, value)`` for ``sum``, ``min`` and ``max``,
    ``(kind, value, order)`` for ``first`` and ``last``. Rows are first reduced to one
    row per key and slide-long slot; each slot row is then copied into the
    ``size / slide`` windows that contain it and merged. Only the pre-aggregated slots
    are multiplied, never raw rows. With ``many_keys``, most slots hold few rows, so the
    copies outnumber the rows: they are made where their key's slots are, in as many tasks
    as they need, and not moved.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    copies = size_us // slide_us
    slot_start = with_window(df, slide, ts, offset).drop("window_end").withColumnRenamed("window_start", "_slot")
    partial, merged = [], []
    for name, (kind, value, *order) in aggs.items():
        if kind in ("count", "sum"):
            partial.append((F.count(F.lit(1)) if kind == "count" else F.sum(value)).alias(name))
            merged.append(F.sum(name).alias(name))
        elif kind in ("min", "max"):
            extreme = F.min if kind == "min" else F.max
            partial.append(extreme(value).alias(name))
            merged.append(extreme(name).alias(name))
        elif kind in ("first", "last"):
            pick, extreme = (F.min_by, F.min) if kind == "first" else (F.max_by, F.max)
            partial += [pick(value, order[0]).alias(name), extreme(order[0]).alias(f"_at_{name}")]
            merged.append(pick(name, f"_at_{name}").alias(name))
        else:
            raise ValueError(f"not mergeable: {kind}")
    slots = slot_start.groupBy(*keys, "_slot").agg(*partial)
    if many_keys and (tasks := tasks_for(df, df.count() * copies)):
        slots = slots.repartition(tasks, *keys)
    spread = slots.withColumn(
        "_i", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    ).withColumn(
        "window_start", F.timestamp_micros(F.unix_micros("_slot") - F.col("_i").cast("bigint") * F.lit(slide_us))
    )
    return spread.groupBy(*keys, "window_start").agg(*merged).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_us))
    )


def sliding_bars(ticks: DataFrame, size: str = "12h", slide: str = "1h", offset: str = "-8h") -> DataFrame:
    """Price bars over overlapping windows: open and close in arrival order, high, low,
    volume and tick count."""
    bars = sliding_aggregate(
        ticks, ["symbol"], size, slide,
        {
            "open": ("first", F.col("price"), "seq"), "high": ("max", F.col("price")), "low": ("min", F.col("price")),
            "close": ("last", F.col("price"), "seq"), "volume": ("sum", F.col("volume").cast("bigint")), "tick_count": ("count", None),
        },
        offset=offset,
    )
    return bars.select("symbol", "window_start", "window_end", "open", "high", "low", "close", "volume", "tick_count")


def _window_partition(keys: list[str]) -> Window:
    return Window.partitionBy(*keys, "window_start")


def window_last_n(ticks: DataFrame, size: str = "60s", n: int = 10) -> DataFrame:
    """Per symbol and window: mean price of only the last ``n`` ticks to arrive.

    The row number filter is planned as a per-partition group limit, so each
    window keeps at most ``n`` rows before the final aggregate.
    """
    w = _window_partition(["symbol"]).orderBy(F.col("seq").desc())
    kept = with_window(ticks, size).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return kept.groupBy("symbol", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("kept_count"), F.avg("price").alias("avg_price")
    )


def _mean_of_kept(kept: DataFrame) -> DataFrame:
    """Count and mean price per window, from rows that stand for ``_n`` ticks each."""
    return kept.groupBy("symbol", "window_start", "window_end").agg(
        F.sum("_n").alias("kept_count"), (F.sum("_sum") / F.sum("_n")).alias("avg_price")
    )


def window_near_last(ticks: DataFrame, size: str = "60s", threshold: float = 1.0) -> DataFrame:
    """Per symbol and window: mean price of ticks within ``threshold`` of the
    window's last tick (distance ``>= threshold`` drops a tick). Ticks are first
    counted per price, so a window orders its distinct prices only."""
    prices = (
        with_window(ticks, size)
        .groupBy("symbol", "window_start", "window_end", "price")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("seq").alias("_seq"))
        .withColumn("_sum", F.col("price") * F.col("_n"))
    )
    last = F.max_by("price", "_seq").over(_window_partition(["symbol"]))
    return _mean_of_kept(prices.withColumn("_last", last).where(F.abs(F.col("price") - F.col("_last")) < threshold))


def window_recent(ticks: DataFrame, size: str = "60s", interval: str = "10s") -> DataFrame:
    """Per symbol and window: mean price of ticks no older than the window's
    greatest time minus ``interval`` (a tick exactly at the bound is kept). Ticks
    are first summed per time, so a window holds one row per distinct time."""
    times = (
        with_window(ticks, size)
        .groupBy("symbol", "window_start", "window_end", "ts")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_sum"))
    )
    latest = F.max("ts").over(_window_partition(["symbol"]))
    bound = F.timestamp_micros(F.unix_micros("_latest") - F.lit(duration_micros(interval)))
    return _mean_of_kept(times.withColumn("_latest", latest).where(F.col("ts") >= bound))


def symbol_sessions(ticks: DataFrame, gap: str = "5min") -> DataFrame:
    """Per symbol, spells of trading separated by more than ``gap`` of silence:
    open and close in arrival order, high, low, volume and tick count."""
    gap_us = duration_micros(gap)
    moments = ticks.groupBy("symbol", F.unix_micros("ts").alias("ts")).agg(
        F.min("seq").alias("_first"),
        F.max("seq").alias("_last"),
        F.min_by("price", "seq").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "seq").alias("close"),
        F.sum(F.col("volume").cast("bigint")).alias("volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )
    sessions = with_session(moments, "symbol", gap_us).groupBy("symbol", "session_ts").agg(
        F.max("ts").alias("_end"),
        F.min_by("open", "_first").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_last").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
    )
    return sessions.select(
        "symbol",
        F.timestamp_micros("session_ts").alias("session_start"),
        F.timestamp_micros(F.col("_end") + gap_us).alias("session_end"),
        "open", "high", "low", "close", "volume", "tick_count",
    )


def window_avg(df: DataFrame, keys: list[str], value: str, size: str = "1s", ts: str = "ts") -> DataFrame:
    """Per key and window: row count and floating-point mean of ``value``."""
    return (
        with_window(df, size, ts)
        .groupBy(*keys, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(value).cast("double")).alias(f"avg_{value}"))
    )
