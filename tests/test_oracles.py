"""Each job against its DuckDB statement at the 0.01 scale and on the odd
tables (nulls, repeated rows and repeated keys)."""

import pytest

from eventide.plans import applog, feeds, market, sales, shoppers
from eventide.plans import applog_sql, feeds_sql, market_sql, sales_sql, shoppers_sql
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "ingest_ticks": (market.ingest_ticks, market_sql.INGEST_TICKS_SQL),
    "ohlc_bars": (market.ohlc_bars, market_sql.OHLC_BARS_SQL),
    "vwap_bars": (market.vwap_bars, market_sql.VWAP_BARS_SQL),
    "tick_summary": (market.tick_summary, market_sql.TICK_SUMMARY_SQL),
    "market_summary": (market.market_summary, market_sql.MARKET_SUMMARY_SQL),
    "daily_tick_summary": (market.daily_tick_summary, market_sql.DAILY_TICK_SUMMARY_SQL),
    "window_min_max_price": (market.window_min_max_price, market_sql.WINDOW_MIN_MAX_PRICE_SQL),
    "window_mode_price": (market.window_mode_price, market_sql.WINDOW_MODE_PRICE_SQL),
    "window_tick_count": (market.window_tick_count, market_sql.WINDOW_TICK_COUNT_SQL),
    "window_first_tick": (market.window_first_tick, market_sql.WINDOW_FIRST_TICK_SQL),
    "sliding_window_volume": (market.sliding_window_volume, market_sql.SLIDING_WINDOW_VOLUME_SQL),
    "price_in_cny": (market.price_in_cny, market_sql.PRICE_IN_CNY_SQL),
    "large_trades": (market.large_trades, market_sql.LARGE_TRADES_SQL),
    "split_by_volume": (market.split_by_volume, market_sql.SPLIT_BY_VOLUME_SQL),
    "running_max_price": (market.running_max_price, market_sql.RUNNING_MAX_PRICE_SQL),
    "running_volume_sum": (market.running_volume_sum, market_sql.RUNNING_VOLUME_SUM_SQL),
    "running_max_by_price": (market.running_max_by_price, market_sql.RUNNING_MAX_BY_PRICE_SQL),
    "count_window_volume": (market.count_window_volume, market_sql.COUNT_WINDOW_VOLUME_SQL),
    "pairwise_avg_volume": (market.pairwise_avg_volume, market_sql.PAIRWISE_AVG_VOLUME_SQL),
    "every_n_ticks": (market.every_n_ticks, market_sql.EVERY_N_TICKS_SQL),
    "window_last_n_avg": (market.window_last_n_avg, market_sql.WINDOW_LAST_N_AVG_SQL),
    "window_near_last_avg": (market.window_near_last_avg, market_sql.WINDOW_NEAR_LAST_AVG_SQL),
    "window_recent_avg": (market.window_recent_avg, market_sql.WINDOW_RECENT_AVG_SQL),
    "late_tick_flags": (market.late_tick_flags, market_sql.LATE_TICK_FLAGS_SQL),
    "enrich_latest_sentiment": (market.enrich_latest_sentiment, market_sql.ENRICH_LATEST_SENTIMENT_SQL),
    "sentiment_vwap": (market.sentiment_vwap, market_sql.SENTIMENT_VWAP_SQL),
    "session_window_by_symbol": (market.session_window_by_symbol, market_sql.SYMBOL_SESSIONS_SQL),
    "vwap_by_sentiment_window": (market.vwap_by_sentiment_window, market_sql.VWAP_BY_SENTIMENT_WINDOW_SQL),
    "sentiment_price_reaction": (market.sentiment_price_reaction, market_sql.SENTIMENT_PRICE_REACTION_SQL),
    "sliding_price_bars": (market.sliding_price_bars, market_sql.SLIDING_PRICE_BARS_SQL),
    "sentiment_history": (market.sentiment_history, market_sql.SENTIMENT_HISTORY_SQL),
    "price_correlations": (market.price_correlations, market_sql.PRICE_CORRELATIONS_SQL),
    "daily_market_report": (market.daily_market_report, market_sql.DAILY_MARKET_REPORT_SQL),
}

for _mod, _sql in ((shoppers, shoppers_sql), (feeds, feeds_sql), (applog, applog_sql), (sales, sales_sql)):
    for _name, (_fn, _stmt) in getattr(_sql, "CASES", {}).items():
        CASES[_name] = (getattr(_mod, _fn), _stmt)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    expected = duck_for(data_dir).execute(sql).df()
    actual = job(spark, data_dir).toPandas()
    assert_same_rows(actual, expected)
