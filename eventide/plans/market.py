"""Jobs over market ticks (and sentiment): ingest, bars, running results,
lateness, enrichment and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import local_date, window_bounds
from eventide.operators import alerts, asof, correlations, lateness, reports, running, windows
from eventide.plans.io import output_dir, read_route, table_path, write_and_read, write_routed, write_table
from eventide.sources import read_sentiments, read_ticks, typed_sentiments, valid_ticks
from eventide.sources.ticks import TICKS_SCHEMA, checked_ticks

TYPED_TICK_COLUMNS = ["seq", "symbol", "price", "ts", "volume", "media_status"]
RAW_TICK_COLUMNS = [c.split()[0] for c in TICKS_SCHEMA.split(", ")]
LARGE_TRADE_VOLUME = 100
CNY_RATE = 7


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks ``seq, symbol, price, ts, volume`` straight from the raw table."""
    return valid_ticks(read_ticks(spark, table_path(data_dir, "ticks")))


def ingest_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw ticks, write typed ticks and quarantined rows in one pass, and
    return the typed table."""
    root = output_dir(spark, "ingest_ticks", out_dir)
    rows = checked_ticks(read_ticks(spark, table_path(data_dir, "ticks")))
    valid = F.col("_reason").isNull()
    checked = rows.select(
        "seq", "symbol", "price", F.when(valid, F.col("_ts")).alias("ts"), "volume",
        F.when(valid, F.lit("")).alias("media_status"),
        *[F.when(~valid, F.col(c)).alias(f"raw_{c}") for c in ("trade_date", "trade_time")],
        F.col("_reason").alias("reason"),
        F.when(valid, F.lit("typed")).otherwise(F.lit("quarantine")).alias("route"),
    )
    write_routed(checked, f"{root}/ticks")
    return read_route(spark, f"{root}/ticks", "typed", TYPED_TICK_COLUMNS)


def tick_quarantine(spark: SparkSession, ticks_table: str) -> DataFrame:
    """Rejected rows of an ingested tick table, with the reason."""
    return read_route(
        spark, ticks_table, "quarantine", ["seq", "symbol", "raw_trade_date", "raw_trade_time", "price", "volume", "reason"]
    )


def _typed_then(spark: SparkSession, data_dir: str, job: str, out_dir: str | None, build) -> DataFrame:
    root = output_dir(spark, job, out_dir)
    typed = ingest_ticks(spark, data_dir, root).drop("media_status")
    return write_and_read(spark, build(typed), f"{root}/{job}")


def ohlc_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """5-second OHLC bars per symbol, written as a table (after typed ingest)."""
    return _typed_then(spark, data_dir, "ohlc_bars", out_dir, lambda t: windows.ohlc(t, "5s"))


def vwap_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """5-second VWAP and volume per symbol, written as a table."""
    return _typed_then(spark, data_dir, "vwap_bars", out_dir, lambda t: windows.vwap(t, "5s"))


def running_max_price(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running highest price per symbol in arrival order, written as a table."""
    return _typed_then(spark, data_dir, "running_max_price", out_dir, running.running_max_price)


def tick_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.tick_summary(ticks(spark, data_dir), "5s")


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.market_summary(ticks(spark, data_dir), "5s")


def daily_tick_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and local trading day (midnight to midnight at UTC+8)."""
    return windows.tick_summary(ticks(spark, data_dir), "1d", offset="-8h")


def window_min_max_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_min_max(ticks(spark, data_dir), "10s")


def window_mode_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_mode(ticks(spark, data_dir), "5s")


def window_tick_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_count(ticks(spark, data_dir), "5s")


def window_first_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_first_row(ticks(spark, data_dir), "5s")


def sliding_window_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick count and volume per symbol over 10-second windows every 5 seconds."""
    out = windows.sliding_aggregate(
        ticks(spark, data_dir),
        ["symbol"],
        "10s",
        "5s",
        {"tick_count": ("count", None), "volume": ("sum", F.col("volume").cast("bigint"))},
    )
    return out.select("symbol", "window_start", "window_end", "tick_count", "volume")


def price_in_cny(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ticks(spark, data_dir)
    return t.select("seq", "symbol", (F.col("price") * CNY_RATE).alias("price"), "ts", "volume")


def large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks(spark, data_dir).where(F.col("volume") > LARGE_TRADE_VOLUME)


def split_by_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Large ticks whole to ``large``, seq and one label of each other tick to
    ``main``; returns how every tick was routed."""
    root = output_dir(spark, "split_by_volume", out_dir)
    t = ticks(spark, data_dir)
    large = F.col("volume") > LARGE_TRADE_VOLUME
    write_table(t.where(large).select("seq", "symbol", "price", "ts", "volume"), f"{root}/large")
    write_table(t.where(~large).select("seq", F.lit("small trade").alias("label")), f"{root}/main")
    return t.select("seq", "symbol", "volume", F.when(large, "large").otherwise("main").alias("route"))


def late_tick_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.late_flags(ticks(spark, data_dir), "5s", "5s")


def _statuses(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return typed_sentiments(read_sentiments(spark, table_path(data_dir, table)))


def enrich_latest_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    out = asof.enrich_latest(ticks(spark, data_dir), _statuses(spark, data_dir, "sentiments"))
    return out.select("seq", "symbol", "price", "ts", "volume", "media_status")


def sentiment_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """VWAP per symbol, local trading day and sentiment status."""
    day = local_date(F.col("ts")).alias("trade_day")
    return windows.vwap_by_status(ticks(spark, data_dir), _statuses(spark, data_dir, "sentiments"), [day])


def vwap_by_sentiment_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """VWAP per symbol, minute and the sentiment status in force."""
    start, end = window_bounds(F.col("ts"), "1min")
    bounds = [start.alias("window_start"), end.alias("window_end")]
    return windows.vwap_by_status(ticks(spark, data_dir), _statuses(spark, data_dir, "intraday_sentiments"), bounds)


def session_window_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of trading per symbol, separated by more than 5 minutes of silence."""
    return windows.symbol_sessions(ticks(spark, data_dir), "5min")


def sentiment_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices before and within five minutes after each change of sentiment."""
    return reports.price_reaction(ticks(spark, data_dir), _statuses(spark, data_dir, "intraday_sentiments"), "5min")


def daily_market_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One candle per symbol and trading day from cleaned ticks, written as a table.

    Rows that don't parse go to the quarantine of ``ticks``; repeated and bad
    prints stay in ``prints`` under route ``set_aside``, with the reason.
    """
    root = output_dir(spark, "daily_market_report", out_dir)
    typed = ingest_ticks(spark, data_dir, root).drop("media_status")
    write_routed(reports.judged_prints(typed), f"{root}/prints")
    kept = read_route(spark, f"{root}/prints", "kept", ["seq", "symbol", "trade_day", "price", "volume"])
    return write_and_read(spark, reports.daily_candles(kept), f"{root}/report")


def rising_price_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts on prices that haven't fallen for 3 seconds. Ticks with the clock are
    stored first, as several steps read them."""
    root = output_dir(spark, "rising_price_alerts", out_dir)
    return alerts.clocked_alerts(write_and_read(spark, alerts.with_clock(ticks(spark, data_dir)), f"{root}/clocked"), "3s")


def drop_triggered_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.drop_triggered_avg(ticks(spark, data_dir), "60s", 0.05, 0.01, "10s")


def running_volume_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.running_volume_sum(ticks(spark, data_dir))


def running_max_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.running_max_by_price(ticks(spark, data_dir))


def count_window_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.count_window_sum(ticks(spark, data_dir), 3)


def pairwise_avg_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.count_window_avg(ticks(spark, data_dir), 2)


def every_n_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.every_n_rows(ticks(spark, data_dir), 100)


def window_last_n_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_last_n(ticks(spark, data_dir), "60s", 10)


def window_near_last_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_near_last(ticks(spark, data_dir), "60s", 1.0)


def window_recent_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_recent(ticks(spark, data_dir), "60s", "10s")


def sliding_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-day price bars per symbol, restated every hour."""
    return windows.sliding_bars(ticks(spark, data_dir))


def sentiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's sentiment over time from both feeds; the intraday feed goes first."""
    daily, intraday = (_statuses(spark, data_dir, t) for t in ("sentiments", "intraday_sentiments"))
    return reports.status_history(daily.withColumn("priority", F.lit(0)).unionByName(intraday.withColumn("priority", F.lit(1))))


def price_correlations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which symbols move together from minute to minute. Returns are stored first, as
    several steps read them."""
    root = output_dir(spark, "price_correlations", out_dir)
    returns = write_and_read(spark, reports.minute_returns(ticks(spark, data_dir)), f"{root}/returns")
    return correlations.pair_correlations(returns, least=10)
