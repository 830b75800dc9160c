"""DuckDB statements of what the application-log jobs return (independent checks)."""

PARSED_LOG = """
WITH p AS (SELECT file_name, line_no, line, string_split(line, chr(9)) AS f FROM log_lines),
parsed AS (
  SELECT file_name, line_no, line AS raw, f AS fields, f[2] AS event_type,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS ts
  FROM p
)
"""

PARSE_EVENT_LOG_SQL = PARSED_LOG + "SELECT file_name, line_no, ts, event_type, raw, fields FROM parsed"

ALIVE_EVENTS_SQL = PARSED_LOG + """
SELECT file_name, line_no, ts, fields[3] AS tag1, fields[4] AS tag2, fields[5] AS tag3, fields[6] AS tag4,
       fields[7] AS unique_id, fields[8] AS user_id, fields[9] AS server_id, fields[10] AS role_id,
       fields[11] AS role_name, fields[12] AS role_level, fields[13] AS ip
FROM parsed WHERE event_type = 'alive'
"""

VISIT_EVENTS_SQL = PARSED_LOG + """
SELECT file_name, line_no, ts, fields[3] AS tag1, fields[4] AS tag2, fields[5] AS device_id, fields[6] AS visit_type,
       fields[7] AS visit_data, fields[8] AS oaid, fields[9] AS android_id, fields[10] AS client_ip, fields[11] AS ip
FROM parsed WHERE event_type = 'visit'
"""

CLICK_EVENTS_SQL = PARSED_LOG + """
SELECT file_name, line_no, ts, fields[3] AS tag1, fields[4] AS tag2, fields[5] AS cookie_id, fields[6] AS url,
       fields[7] AS ref, fields[8] AS ua, fields[9] AS ip
FROM parsed WHERE event_type = 'click'
"""

WIDEN_EVENTS_SQL = PARSED_LOG + """
SELECT file_name, line_no, ts, event_type, fields[3] AS f2, fields[4] AS f3, fields[5] AS f4, fields[6] AS f5,
       fields[7] AS f6, fields[8] AS f7, fields[9] AS f8, fields[10] AS f9, fields[11] AS f10, fields[12] AS f11,
       fields[13] AS f12, fields[14] AS f13, fields[15] AS f14, fields[16] AS f15, fields[17] AS f16,
       fields[18] AS f17, fields[19] AS f18, fields[20] AS f19, fields[21] AS f20, fields[22] AS f21
FROM parsed WHERE len(fields) BETWEEN 7 AND 22
"""

EVENT_LOG_ETL_SQL = PARSED_LOG + """
SELECT file_name, line_no, event_type, ts, fields[3] AS tag1, fields[4] AS tag2,
       CASE WHEN event_type = 'alive' THEN fields[13] ELSE fields[11] END AS ip
FROM parsed WHERE event_type IN ('alive', 'visit')
"""

CHAT_WORDS_SQL = PARSED_LOG + """
, w AS (SELECT file_name, line_no, list_filter(string_split(fields[8], ' '), lambda x: x <> '') AS words
        FROM parsed WHERE event_type = 'chat' AND len(fields) > 7)
SELECT file_name, line_no, generate_subscripts(words, 1) AS position, unnest(words) AS word FROM w
"""

RUNNING_LATEST_EVENT_SQL = PARSED_LOG + """
, b AS (SELECT file_name, line_no, event_type,
          min({'n': -epoch_us(ts), 'f': file_name, 'l': line_no, 'ts': ts})
            OVER (PARTITION BY event_type ORDER BY file_name, line_no ROWS UNBOUNDED PRECEDING) AS best
        FROM parsed WHERE ts IS NOT NULL)
SELECT file_name, line_no, event_type, best.f AS latest_file, best.l AS latest_line_no, best.ts AS latest_ts FROM b
"""

WINDOW_EARLIEST_EVENT_SQL = PARSED_LOG + """
, e AS (SELECT epoch_us(ts) // 5000000 AS wi, min({'ts': ts, 'f': file_name, 'l': line_no}) AS m
        FROM parsed WHERE event_type = 'pay' AND ts IS NOT NULL GROUP BY wi)
SELECT make_timestamp(wi * 5000000) AS window_start, make_timestamp(wi * 5000000 + 5000000) AS window_end,
       m.f AS file_name, m.l AS line_no, m.ts AS ts FROM e
"""

ALIVE_COUNTS_PER_SERVER_SQL = PARSED_LOG + """
SELECT fields[9] AS server_id, make_timestamp(epoch_us(ts) // 60000000 * 60000000) AS window_start,
       make_timestamp(epoch_us(ts) // 60000000 * 60000000 + 60000000) AS window_end, count(*) AS alive_lines
FROM parsed WHERE event_type = 'alive' AND ts IS NOT NULL AND len(fields) > 8 GROUP BY ALL
"""

EVENTS_AFTER_SQL = PARSED_LOG + """
SELECT file_name, line_no, ts, event_type FROM parsed WHERE epoch_ms(ts) > 1778428800000
"""

DESCRIBE_EVENTS_SQL = PARSED_LOG + """
SELECT file_name, line_no, 'event time: ' || epoch_ms(ts) || ', event type: ' || event_type AS label
FROM parsed WHERE ts IS NOT NULL AND len(fields) >= 2
"""

ROUTE_CLASSES_SQL = """
SELECT file_name, line_no, string_split(line, chr(9))[3] AS key,
       CASE WHEN regexp_matches(coalesce(string_split(line, chr(9))[3], ''), '[0-9]') THEN 0 ELSE 2 END AS half
FROM log_lines
"""

SERVER_DAILY_PLAYERS_SQL = PARSED_LOG + """
, b AS (SELECT fields[8] AS user_id, fields[9] AS server_id, date_trunc('hour', ts) AS hour,
               CAST(ts + INTERVAL 8 HOUR AS DATE) AS day
        FROM parsed WHERE event_type = 'alive' AND ts IS NOT NULL AND fields[8] <> '' AND fields[9] <> ''),
f AS (SELECT user_id, min(day) AS first_day FROM b GROUP BY user_id),
h AS (SELECT server_id, day, hour, count(DISTINCT user_id) AS players FROM b GROUP BY ALL),
k AS (SELECT server_id, day, max(players) AS peak_players FROM h GROUP BY ALL),
top AS (SELECT server_id, day, peak_players, min(hour) AS peak_hour FROM k JOIN h USING (server_id, day)
      WHERE players = peak_players GROUP BY ALL)
SELECT server_id, day, count(DISTINCT user_id) AS active_players,
       count(DISTINCT CASE WHEN day = first_day THEN user_id END) AS new_players, any_value(peak_players) AS peak_players,
       any_value(peak_hour) AS peak_hour
FROM b JOIN f USING (user_id) JOIN top USING (server_id, day) GROUP BY server_id, day
"""

NEW_PLAYER_SOURCES_SQL = PARSED_LOG + """
, h AS (SELECT fields[8] AS user_id, ts AS first_seen, fields[9] AS server_id, fields[13] AS ip FROM parsed
        WHERE event_type = 'alive' AND ts IS NOT NULL AND fields[8] <> '' AND fields[13] <> ''
        QUALIFY row_number() OVER (PARTITION BY fields[8] ORDER BY ts, file_name, line_no) = 1),
c AS (SELECT fields[9] AS ip, ts AS clicked_at, fields[3] AS channel, fields[5] AS cookie_id, fields[6] AS url FROM parsed
      WHERE event_type = 'click' AND ts IS NOT NULL AND fields[9] <> ''
      QUALIFY row_number() OVER (PARTITION BY fields[9], ts ORDER BY file_name DESC, line_no DESC) = 1)
SELECT h.*, c.clicked_at, c.channel, c.cookie_id, c.url FROM h ASOF LEFT JOIN c ON h.ip = c.ip AND h.first_seen >= c.clicked_at
"""

CASES = {
    "new_player_sources": ("new_player_sources", NEW_PLAYER_SOURCES_SQL),
    "server_daily_players": ("server_daily_players", SERVER_DAILY_PLAYERS_SQL),
    "parse_event_log": ("parse_event_log", PARSE_EVENT_LOG_SQL),
    "alive_events": ("alive_events", ALIVE_EVENTS_SQL),
    "visit_events": ("visit_events", VISIT_EVENTS_SQL),
    "click_events": ("click_events", CLICK_EVENTS_SQL),
    "widen_events": ("widen_events", WIDEN_EVENTS_SQL),
    "event_log_etl": ("event_log_etl", EVENT_LOG_ETL_SQL),
    "chat_words": ("chat_words", CHAT_WORDS_SQL),
    "running_latest_event": ("running_latest_event", RUNNING_LATEST_EVENT_SQL),
    "window_earliest_event": ("window_earliest_event", WINDOW_EARLIEST_EVENT_SQL),
    "alive_counts_per_server": ("alive_counts_per_server", ALIVE_COUNTS_PER_SERVER_SQL),
    "events_after": ("events_after", EVENTS_AFTER_SQL),
    "describe_events": ("describe_events", DESCRIBE_EVENTS_SQL),
}

STREAM_PARSED_LOG_SQL = PARSED_LOG + "SELECT file_name, line_no, ts, event_type, fields FROM parsed"
