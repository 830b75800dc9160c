"""DuckDB statements of what the keyed-feed jobs return (independent checks)."""

VALID_LINES = """
WITH parts AS (SELECT channel, seq, arrived_ms, string_split(line, ' ') AS f FROM keyed_lines),
valid AS (
  SELECT channel, seq, arrived_ms, f[1] AS key, make_timestamp(TRY_CAST(f[2] AS BIGINT) * 1000) AS ts,
         TRY_CAST(f[3] AS INTEGER) AS value, TRY_CAST(f[2] AS BIGINT) AS ms
  FROM parts
  WHERE len(f) = 3 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
    AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
)
"""

PARSE_KEYED_LINES_SQL = VALID_LINES + "SELECT channel, seq, arrived_ms, key, ts, value FROM valid"

WINDOW_JOIN_SQL = VALID_LINES + """
, w AS (SELECT *, ms // 10000 AS wi FROM valid)
SELECT l.key, make_timestamp(l.wi * 10000000) AS window_start, l.seq AS left_seq, r.seq AS right_seq,
       l.value AS left_value, r.value AS right_value
FROM w l JOIN w r ON l.key = r.key AND l.wi = r.wi
WHERE l.channel = 'left' AND r.channel = 'right'
"""

INTERVAL_JOIN_SQL = VALID_LINES + """
SELECT l.key, l.seq AS left_seq, r.seq AS right_seq, l.ts AS left_ts, r.ts AS right_ts,
       l.value AS left_value, r.value AS right_value
FROM valid l JOIN valid r ON l.key = r.key AND r.ms BETWEEN l.ms - 5 AND l.ms + 10
WHERE l.channel = 'left' AND r.channel = 'right'
"""

WINDOW_COGROUP_SQL = VALID_LINES + """
SELECT key, make_timestamp(ms // 10000 * 10000000) AS window_start,
       coalesce(list(value ORDER BY seq) FILTER (WHERE channel = 'left'), []) AS left_values,
       coalesce(list(value ORDER BY seq) FILTER (WHERE channel = 'right'), []) AS right_values
FROM valid GROUP BY key, ms // 10000
"""

WINDOW_AVG_VALUE_SQL = VALID_LINES + """
SELECT key, make_timestamp(ms // 1000 * 1000000) AS window_start, make_timestamp((ms // 1000 + 1) * 1000000) AS window_end,
       count(*) AS rows, avg(value) AS avg_value
FROM valid GROUP BY key, ms // 1000
"""

INGEST_TIME_WINDOW_COUNT_SQL = VALID_LINES + """
SELECT key, make_timestamp(arrived_ms // 5000 * 5000000) AS window_start,
       make_timestamp((arrived_ms // 5000 + 1) * 5000000) AS window_end, count(*) AS rows,
       sum(value::BIGINT) AS value_sum
FROM valid GROUP BY key, arrived_ms // 5000
"""

WATERMARK_AUDIT_SQL = VALID_LINES + """
, m AS (SELECT *, max(ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS incl,
               max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS excl FROM valid)
SELECT seq, key, ts, make_timestamp((incl - 5000) * 1000) AS watermark, coalesce(ms < excl - 5000, false) AS is_late
FROM m
"""

WINDOW_MEMBERS_SQL = VALID_LINES + """
, m AS (SELECT *, max(ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 5000 AS wm FROM valid),
wins AS (SELECT DISTINCT ms // 5000 AS wi FROM valid),
closes AS (SELECT wi, (SELECT min(wm) FROM m WHERE m.wm >= (wins.wi + 1) * 5000 - 1) AS cw FROM wins)
SELECT m.seq, m.key, make_timestamp(m.ms // 5000 * 5000000) AS window_start,
       make_timestamp((m.ms // 5000 + 1) * 5000000) AS window_end, make_timestamp(c.cw * 1000) AS close_watermark
FROM m JOIN closes c ON m.ms // 5000 = c.wi
"""

LATE_UPDATES_SQL = VALID_LINES + """
, m AS (SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm,
               (ms // 5000 + 1) * 5000 - 1 AS last FROM valid),
c AS (SELECT *, CASE WHEN wm IS NULL OR last > wm THEN 'on' WHEN last + 5000 > wm THEN 'tol' ELSE 'drop' END AS cls FROM m),
base AS (SELECT key, ms // 5000 AS wi, count(*) AS n FROM c WHERE cls = 'on' GROUP BY ALL),
tol AS (SELECT key, ms // 5000 AS wi, row_number() OVER (PARTITION BY key, ms // 5000 ORDER BY seq) AS k FROM c WHERE cls = 'tol')
SELECT key, make_timestamp(wi * 5000000) AS window_start, n AS row_count, 'first' AS tag FROM base
UNION ALL
SELECT t.key, make_timestamp(t.wi * 5000000), coalesce(b.n, 0) + t.k,
       CASE WHEN b.n IS NULL AND t.k = 1 THEN 'first' ELSE 'updated' END
FROM tol t LEFT JOIN base b USING (key, wi)
"""

EARLY_FIRING_SUM_SQL = VALID_LINES + """
, d AS (SELECT *, (ms + 28800000) // 86400000 * 86400000 - 28800000 AS ws FROM valid),
i AS (SELECT key, ws, (ms - ws) // 5000 + 1 AS k, sum(value::BIGINT) AS s FROM d GROUP BY ALL)
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + k * 5000) * 1000) AS as_of,
       sum(s) OVER (PARTITION BY key, ws ORDER BY k ROWS UNBOUNDED PRECEDING)::BIGINT AS value_sum
FROM i
"""

WATERMARK_DELAY_REPORT_SQL = """
WITH f AS (SELECT seq, string_split(line, ' ') AS p FROM keyed_lines),
r AS (
  SELECT 'ticks' AS feed, seq, epoch_ms(try_strptime(trade_date || trade_time, '%Y%m%d%H%M%S'))::HUGEINT AS ms FROM ticks
  WHERE regexp_full_match(trade_date, '[0-9]{8}') AND regexp_full_match(trade_time, '[0-9]{6}')
  UNION ALL SELECT 'behaviors', seq, ts::HUGEINT * 1000 FROM behaviors
  UNION ALL SELECT 'keyed_lines', seq, TRY_CAST(p[2] AS BIGINT)::HUGEINT FROM f
  WHERE len(p) = 3 AND regexp_full_match(p[2], '[0-9]+') AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL),
m AS (SELECT *, max(ms) OVER (PARTITION BY feed ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM r WHERE ms IS NOT NULL)
SELECT feed, d AS delay_seconds, count(*) AS row_count, count(*) FILTER (WHERE ms < before - d * 1000) AS late_rows
FROM m, (VALUES (0), (5), (60)) AS t(d) GROUP BY ALL
"""

CASES = {
    "watermark_delay_report": ("watermark_delay_report", WATERMARK_DELAY_REPORT_SQL),
    "parse_keyed_lines": ("parse_keyed_lines_job", PARSE_KEYED_LINES_SQL),
    "window_join": ("window_join", WINDOW_JOIN_SQL),
    "interval_join": ("interval_join", INTERVAL_JOIN_SQL),
    "window_cogroup": ("window_cogroup", WINDOW_COGROUP_SQL),
    "window_avg_value": ("window_avg_value", WINDOW_AVG_VALUE_SQL),
    "ingest_time_window_count": ("ingest_time_window_count", INGEST_TIME_WINDOW_COUNT_SQL),
    "watermark_audit": ("watermark_audit", WATERMARK_AUDIT_SQL),
    "window_members": ("window_members", WINDOW_MEMBERS_SQL),
    "late_updates": ("late_updates", LATE_UPDATES_SQL),
    "early_firing_sum": ("early_firing_sum", EARLY_FIRING_SUM_SQL),
}
