"""DuckDB statements of what the shopper jobs return (independent checks)."""

INGEST_BEHAVIORS_SQL = """
SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(ts * 1000000) AS ts FROM behaviors
"""

RUNNING_BEHAVIOR_COUNT_SQL = """
SELECT seq, user_id, behavior, row_number() OVER (PARTITION BY user_id, behavior ORDER BY seq) AS behavior_count
FROM behaviors
"""

PATTERN_MATCHES_SQL = """
WITH p AS (SELECT *, lag(behavior) OVER (PARTITION BY user_id ORDER BY seq) AS prev FROM behaviors),
r AS (SELECT *, lead(valid_from) OVER (ORDER BY valid_from) AS valid_to FROM behavior_patterns)
SELECT p.seq, p.user_id, r.first_behavior, r.second_behavior, make_timestamp(p.ts * 1000000) AS ts
FROM p JOIN r ON p.ts >= r.valid_from AND (r.valid_to IS NULL OR p.ts < r.valid_to)
WHERE p.prev = r.first_behavior AND p.behavior = r.second_behavior
"""

TIME_TO_FIRST_BUY_SQL = """
SELECT user_id, arg_min(ts, seq) FILTER (WHERE behavior = 'buy') - arg_min(ts, seq) AS seconds
FROM behaviors GROUP BY user_id HAVING count(*) FILTER (WHERE behavior = 'buy') > 0
"""

USER_SESSIONS_SQL = """
WITH o AS (SELECT user_id, ts, behavior,
             lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS prev FROM behaviors),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800 THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 1800) * 1000000) AS session_end, count(*) AS actions,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM s GROUP BY user_id, sid
"""

HOURLY_BEHAVIOR_COUNTS_SQL = """
SELECT make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end, behavior, count(*) AS actions
FROM behaviors GROUP BY ALL
"""

HOT_ITEMS_HOURLY_SQL = """
WITH v AS (SELECT item_id, ts // 300 * 300 - k * 300 AS ws FROM behaviors, range(0, 12) AS r(k) WHERE behavior = 'pv'),
c AS (SELECT ws, item_id, count(*) AS views FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS rank FROM c)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       rank, item_id, views
FROM r WHERE rank <= 3
"""

DAILY_CONVERSION_FUNNEL_SQL = """
WITH b AS (SELECT *, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM behaviors),
v AS (SELECT day, user_id, min(ts) FILTER (WHERE behavior = 'pv') AS viewed, count(*) FILTER (WHERE behavior = 'pv') AS views
      FROM b GROUP BY ALL),
a AS (SELECT day, user_id, min(ts) AS added FROM b JOIN v USING (day, user_id)
      WHERE behavior IN ('cart', 'fav') AND ts >= viewed GROUP BY ALL),
p AS (SELECT DISTINCT day, user_id, true AS bought FROM b JOIN a USING (day, user_id) WHERE behavior = 'buy' AND ts >= added)
SELECT day, CAST(sum(views) AS BIGINT) AS page_views, count(*) AS visitors, count(viewed) AS viewers, count(added) AS adders,
       count(bought) AS buyers
FROM v LEFT JOIN a USING (day, user_id) LEFT JOIN p USING (day, user_id) GROUP BY day
"""

VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM behaviors),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, cohort_users, count(*) AS active_users
FROM d JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY ALL
"""

SESSIONS_BY_ACTION_GAP_SQL = """
WITH o AS (SELECT *, ts + CASE WHEN behavior IN ('cart', 'fav') THEN 7200 ELSE 1800 END AS open_until FROM behaviors),
p AS (SELECT *, max(open_until) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM o),
s AS (SELECT *, sum(CASE WHEN reached IS NULL OR ts > reached THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp(max(open_until) * 1000000) AS session_end,
       count(*) AS actions, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM s GROUP BY user_id, sid
"""

ITEMS_WANTED_TOGETHER_SQL = """
WITH w AS (SELECT DISTINCT user_id, item_id FROM behaviors WHERE behavior IN ('cart', 'fav', 'buy')),
n AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS shoppers FROM w)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS shoppers, any_value(a.shoppers) AS shoppers_a,
       any_value(b.shoppers) AS shoppers_b
FROM n AS a JOIN n AS b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY a.item_id, b.item_id HAVING count(*) > 1
"""

CASES = {
    "items_wanted_together": ("items_wanted_together", ITEMS_WANTED_TOGETHER_SQL),
    "sessions_by_action_gap": ("sessions_by_action_gap", SESSIONS_BY_ACTION_GAP_SQL),
    "ingest_behaviors": ("ingest_behaviors", INGEST_BEHAVIORS_SQL),
    "running_behavior_count": ("running_behavior_count", RUNNING_BEHAVIOR_COUNT_SQL),
    "pattern_matches": ("pattern_matches", PATTERN_MATCHES_SQL),
    "time_to_first_buy": ("time_to_first_buy", TIME_TO_FIRST_BUY_SQL),
    "user_sessions": ("user_sessions", USER_SESSIONS_SQL),
    "hourly_behavior_counts": ("hourly_behavior_counts", HOURLY_BEHAVIOR_COUNTS_SQL),
    "hot_items_hourly": ("hot_items_hourly", HOT_ITEMS_HOURLY_SQL),
    "daily_conversion_funnel": ("daily_conversion_funnel", DAILY_CONVERSION_FUNNEL_SQL),
    "visitor_retention": ("visitor_retention", VISITOR_RETENTION_SQL),
}
