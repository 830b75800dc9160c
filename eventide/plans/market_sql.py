"""DuckDB statements of what the market jobs return, over the raw tables
registered as views under their names. Used as independent checks.

Timestamps are naive UTC; windows are epoch-aligned microsecond arithmetic.
"""

VALID_TICKS = """
WITH valid AS (
  SELECT seq, symbol, price, volume, ts FROM (
    SELECT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') AND regexp_full_match(trade_time, '[0-9]{6}')
             THEN try_strptime(trade_date || trade_time, '%Y%m%d%H%M%S') - INTERVAL 8 HOUR END AS ts
    FROM ticks)
  WHERE ts IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
),
w AS (
  SELECT *, make_timestamp(epoch_us(ts) // 5000000 * 5000000) AS window_start,
         make_timestamp(epoch_us(ts) // 5000000 * 5000000 + 5000000) AS window_end
  FROM valid
)
"""

INGEST_TICKS_SQL = VALID_TICKS + "SELECT seq, symbol, price, ts, volume, '' AS media_status FROM valid"

OHLC_BARS_SQL = VALID_TICKS + """
SELECT symbol, window_start, window_end, arg_min(price, seq) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, seq) AS close, count(*) AS tick_count
FROM w GROUP BY symbol, window_start, window_end
"""

VWAP_BARS_SQL = VALID_TICKS + """
SELECT symbol, window_start, window_end,
       sum(price * volume) / nullif(sum(volume::BIGINT), 0) AS vwap, sum(volume::BIGINT) AS volume
FROM w GROUP BY symbol, window_start, window_end
"""

TICK_SUMMARY_SQL = VALID_TICKS + """
SELECT symbol, window_start, window_end, arg_max(price, seq) AS last_price, arg_max(ts, seq) AS last_ts,
       sum(volume::BIGINT) AS volume
FROM w GROUP BY symbol, window_start, window_end
"""

MARKET_SUMMARY_SQL = VALID_TICKS + """
SELECT window_start, window_end, arg_min(symbol, seq) AS first_symbol, arg_max(price, seq) AS last_price,
       arg_max(ts, seq) AS last_ts, sum(volume::BIGINT) AS volume
FROM w GROUP BY window_start, window_end
"""

DAILY_TICK_SUMMARY_SQL = VALID_TICKS + """
, d AS (SELECT *, make_timestamp((epoch_us(ts) + 28800000000) // 86400000000 * 86400000000 - 28800000000) AS ws FROM valid)
SELECT symbol, ws AS window_start, ws + INTERVAL 1 DAY AS window_end, arg_max(price, seq) AS last_price,
       arg_max(ts, seq) AS last_ts, sum(volume::BIGINT) AS volume
FROM d GROUP BY symbol, ws
"""

WINDOW_MIN_MAX_PRICE_SQL = VALID_TICKS + """
SELECT symbol, max(price) AS max_price, min(price) AS min_price,
       make_timestamp(epoch_us(ts) // 10000000 * 10000000 + 10000000) AS window_end
FROM valid GROUP BY ALL
"""

WINDOW_MODE_PRICE_SQL = VALID_TICKS + """
, c AS (SELECT symbol, window_start, window_end, price, count(*) AS n FROM w GROUP BY ALL)
SELECT symbol, window_start, window_end, first(price ORDER BY n DESC, price ASC) AS mode_price
FROM c GROUP BY symbol, window_start, window_end
"""

WINDOW_TICK_COUNT_SQL = VALID_TICKS + """
SELECT window_start, window_end, count(*) AS tick_count FROM w GROUP BY ALL
"""

WINDOW_FIRST_TICK_SQL = VALID_TICKS + """
SELECT symbol, window_start, min(seq) AS seq, arg_min(price, seq) AS price, arg_min(ts, seq) AS ts,
       arg_min(volume, seq) AS volume
FROM w GROUP BY symbol, window_start
"""

SLIDING_WINDOW_VOLUME_SQL = VALID_TICKS + """
, s AS (SELECT symbol, volume, make_timestamp(epoch_us(ts) // 5000000 * 5000000 - k * 5000000) AS window_start
        FROM valid, range(0, 2) AS r(k))
SELECT symbol, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS tick_count,
       sum(volume::BIGINT) AS volume
FROM s GROUP BY symbol, window_start
"""

PRICE_IN_CNY_SQL = VALID_TICKS + "SELECT seq, symbol, price * 7 AS price, ts, volume FROM valid"

LARGE_TRADES_SQL = VALID_TICKS + "SELECT seq, symbol, price, ts, volume FROM valid WHERE volume > 100"

SPLIT_BY_VOLUME_SQL = VALID_TICKS + """
SELECT seq, symbol, volume, CASE WHEN volume > 100 THEN 'large' ELSE 'main' END AS route FROM valid
"""

RUNNING_MAX_PRICE_SQL = VALID_TICKS + """
SELECT seq, symbol,
       max(price) OVER (PARTITION BY symbol ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_price,
       first_value(ts) OVER (PARTITION BY symbol ORDER BY seq) AS first_ts,
       first_value(volume) OVER (PARTITION BY symbol ORDER BY seq) AS first_volume
FROM valid
"""

RUNNING_VOLUME_SUM_SQL = VALID_TICKS + """
SELECT seq, symbol,
       sum(volume::BIGINT) OVER (PARTITION BY symbol ORDER BY seq ROWS UNBOUNDED PRECEDING) AS volume_sum,
       first_value(price) OVER (PARTITION BY symbol ORDER BY seq) AS first_price,
       first_value(ts) OVER (PARTITION BY symbol ORDER BY seq) AS first_ts
FROM valid
"""

RUNNING_MAX_BY_PRICE_SQL = VALID_TICKS + """
, b AS (SELECT seq, symbol,
       max({'p': price, 'ns': -seq, 'seq': seq, 'ts': ts, 'volume': volume})
         OVER (PARTITION BY symbol ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
       FROM valid)
SELECT seq, symbol, best.seq AS best_seq, best.p AS best_price, best.ts AS best_ts, best.volume AS best_volume FROM b
"""

NUMBERED_TICKS = VALID_TICKS + """
, n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS rn FROM valid)
"""

COUNT_WINDOW_VOLUME_SQL = NUMBERED_TICKS + """
SELECT symbol, (rn - 1) // 3 + 1 AS block_no, max(seq) AS last_seq, sum(volume::BIGINT) AS volume_sum
FROM n GROUP BY symbol, block_no HAVING count(*) = 3
"""

PAIRWISE_AVG_VOLUME_SQL = NUMBERED_TICKS + """
SELECT symbol, (rn - 1) // 2 + 1 AS block_no, max(seq) AS last_seq, sum(volume::BIGINT) // 2 AS avg_volume
FROM n GROUP BY symbol, block_no HAVING count(*) = 2
"""

EVERY_N_TICKS_SQL = VALID_TICKS + """
, r AS (SELECT symbol, seq,
          row_number() OVER (PARTITION BY symbol ORDER BY seq) AS tick_no,
          sum(volume::BIGINT) OVER (PARTITION BY symbol ORDER BY seq ROWS UNBOUNDED PRECEDING) AS volume_sum,
          max(price) OVER (PARTITION BY symbol ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_price
        FROM valid)
SELECT symbol, tick_no, seq, volume_sum, max_price FROM r WHERE tick_no % 100 = 0
"""

MINUTE_TICKS = VALID_TICKS + """
, m AS (SELECT *, make_timestamp(epoch_us(ts) // 60000000 * 60000000) AS window_start,
          make_timestamp(epoch_us(ts) // 60000000 * 60000000 + 60000000) AS window_end FROM valid)
"""

WINDOW_LAST_N_AVG_SQL = MINUTE_TICKS + """
, k AS (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY seq DESC) AS rn FROM m)
SELECT symbol, window_start, window_end, count(*) AS kept_count, avg(price) AS avg_price
FROM k WHERE rn <= 10 GROUP BY ALL
"""

WINDOW_NEAR_LAST_AVG_SQL = MINUTE_TICKS + """
, k AS (SELECT *, last_value(price) OVER (PARTITION BY symbol, window_start ORDER BY seq
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last FROM m)
SELECT symbol, window_start, window_end, count(*) AS kept_count, avg(price) AS avg_price
FROM k WHERE abs(price - last) < 1.0 GROUP BY ALL
"""

WINDOW_RECENT_AVG_SQL = MINUTE_TICKS + """
, k AS (SELECT *, max(ts) OVER (PARTITION BY symbol, window_start) AS latest FROM m)
SELECT symbol, window_start, window_end, count(*) AS kept_count, avg(price) AS avg_price
FROM k WHERE ts >= latest - INTERVAL 10 SECOND GROUP BY ALL
"""

LATE_TICK_FLAGS_SQL = VALID_TICKS + """
, p AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 5 SECOND - INTERVAL 1 MILLISECOND AS wm_before FROM w)
SELECT seq, symbol, ts, window_start, wm_before,
       coalesce(wm_before IS NOT NULL AND window_end - INTERVAL 1 MILLISECOND <= wm_before, false) AS is_late
FROM p
"""

ENRICHED_TICKS = VALID_TICKS + """
, s AS (SELECT symbol, make_timestamp(ts_ms * 1000) AS sts, arg_max(status, seq) AS status
        FROM sentiments WHERE status IS NOT NULL GROUP BY symbol, ts_ms),
e AS (SELECT v.seq, v.symbol, v.price, v.ts, v.volume, s.status AS media_status
      FROM valid v ASOF JOIN s ON v.symbol = s.symbol AND v.ts >= s.sts)
"""

ENRICH_LATEST_SENTIMENT_SQL = ENRICHED_TICKS + "SELECT * FROM e"

SENTIMENT_VWAP_SQL = ENRICHED_TICKS + """
SELECT symbol, CAST(ts + INTERVAL 8 HOUR AS DATE) AS trade_day, media_status, sum(volume::BIGINT) AS volume,
       sum(price * volume) / nullif(sum(volume::BIGINT), 0) AS vwap, count(*) AS tick_count
FROM e GROUP BY ALL
"""

STREAM_INGESTED_TICKS_SQL = VALID_TICKS + "SELECT seq, symbol, price, ts, volume FROM valid"

SYMBOL_SESSIONS_SQL = VALID_TICKS + """
, g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) AS silence FROM valid),
s AS (SELECT *, count(*) FILTER (WHERE silence > INTERVAL 5 MINUTE) OVER (PARTITION BY symbol ORDER BY ts, seq
              ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT symbol, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, arg_min(price, seq) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, seq) AS close, sum(volume::BIGINT) AS volume, count(*) AS tick_count
FROM s GROUP BY symbol, session
"""

INTRADAY_STATUSES = VALID_TICKS + """
, s AS (SELECT symbol, make_timestamp(ts_ms * 1000) AS sts, arg_max(status, seq) AS status
        FROM intraday_sentiments WHERE status IS NOT NULL GROUP BY symbol, ts_ms)
"""

VWAP_BY_SENTIMENT_WINDOW_SQL = INTRADAY_STATUSES + """
SELECT v.symbol, time_bucket(INTERVAL 1 MINUTE, v.ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, v.ts) + INTERVAL 1 MINUTE AS window_end, s.status AS media_status,
       sum(v.volume::BIGINT) AS volume, sum(v.price * v.volume) / nullif(sum(v.volume::BIGINT), 0) AS vwap, count(*) AS tick_count
FROM valid v ASOF JOIN s ON v.symbol = s.symbol AND v.ts >= s.sts GROUP BY ALL
"""

SENTIMENT_PRICE_REACTION_SQL = INTRADAY_STATUSES + """
, o AS (SELECT symbol, sts AS changed_at, status, lag(status) OVER (PARTITION BY symbol ORDER BY sts) AS old FROM s),
r AS (
  SELECT symbol, changed_at, status,
         (SELECT arg_max(v.price, (v.ts, v.seq)) FROM valid v WHERE v.symbol = o.symbol AND v.ts <= o.changed_at) AS price_before,
         (SELECT arg_max(v.price, (v.ts, v.seq)) FROM valid v WHERE v.symbol = o.symbol AND v.ts > o.changed_at
            AND v.ts <= o.changed_at + INTERVAL 5 MINUTE) AS price_after
  FROM o WHERE old <> status)
SELECT *, price_after / nullif(price_before, 0) - 1 AS price_return FROM r
"""

DAILY_MARKET_REPORT_SQL = VALID_TICKS + """
, p AS (SELECT *, CAST(ts + INTERVAL 8 HOUR AS DATE) AS trade_day, row(ts, price, volume) AS content,
               lag(row(ts, price, volume)) OVER (PARTITION BY symbol ORDER BY seq) AS before FROM valid),
n AS (SELECT *, row_number() OVER (PARTITION BY symbol, trade_day ORDER BY price) AS pos,
             count(*) OVER (PARTITION BY symbol, trade_day) AS n FROM p WHERE before IS NULL OR before <> content),
m AS (SELECT symbol, trade_day, max(price) AS median FROM n WHERE pos = (n + 1) // 2 GROUP BY ALL),
d AS (SELECT symbol, trade_day, arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
             arg_max(price, seq) AS close, sum(volume::BIGINT) AS volume
      FROM n JOIN m USING (symbol, trade_day) WHERE price BETWEEN median / 2 AND median * 2 GROUP BY ALL),
c AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_day) AS prev_close FROM d)
SELECT *, 100 * (close - prev_close) / nullif(prev_close, 0) AS change_pct FROM c
"""

ENRICH_INTRADAY_SENTIMENT_SQL = INTRADAY_STATUSES + """
SELECT v.seq, v.symbol, v.price, v.ts, v.volume, s.status AS media_status
FROM valid v ASOF JOIN s ON v.symbol = s.symbol AND v.ts >= s.sts
"""

SLIDING_PRICE_BARS_SQL = VALID_TICKS + """
, h AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ts) - k * INTERVAL 1 HOUR AS start FROM valid, range(0, 12) AS r(k))
SELECT symbol, start AS window_start, start + INTERVAL 12 HOUR AS window_end, arg_min(price, seq) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, seq) AS close, sum(volume::BIGINT) AS volume, count(*) AS tick_count
FROM h GROUP BY symbol, start
"""

SENTIMENT_HISTORY_SQL = """
WITH a AS (SELECT symbol, ts_ms, status, 0 AS priority, seq FROM sentiments
           UNION ALL SELECT symbol, ts_ms, status, 1, seq FROM intraday_sentiments),
c AS (SELECT * FROM a WHERE status IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY symbol, ts_ms ORDER BY priority DESC, seq DESC) = 1),
d AS (SELECT *, coalesce(status <> lag(status) OVER (PARTITION BY symbol ORDER BY ts_ms), true) AS fresh FROM c),
p AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY symbol ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS period FROM d),
g AS (SELECT symbol, period, min(ts_ms) AS since, any_value(status) AS status, count(*) AS reports FROM p GROUP BY ALL)
SELECT symbol, make_timestamp(since * 1000) AS valid_from,
       make_timestamp(1000 * lead(since) OVER (PARTITION BY symbol ORDER BY since)) AS valid_to, status, reports
FROM g
"""

PRICE_CORRELATIONS_SQL = VALID_TICKS + """
, c AS (SELECT symbol, epoch_us(ts) // 60000000 AS minute, arg_max(price, seq) AS close FROM valid GROUP BY ALL),
r AS (SELECT c.symbol, c.minute, c.close / b.close - 1 AS change
      FROM c JOIN c AS b ON b.symbol = c.symbol AND b.minute = c.minute - 1 WHERE b.close > 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS minutes,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM r AS a JOIN r AS b ON a.minute = b.minute AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 10
"""
