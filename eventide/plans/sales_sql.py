"""DuckDB statements of what the sales jobs return (independent checks)."""

ORDERS = """
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, user_id, order_amount, category,
         CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
              THEN try_strptime(order_time, '%Y-%m-%d %H:%M:%S:%g') - INTERVAL 8 HOUR END AS ts
  FROM shop_orders
)
"""

INGEST_SHOP_ORDERS_SQL = ORDERS + "SELECT order_id, user_id, order_amount, ts, category FROM o"

SNAPSHOTS = ORDERS + """
, c AS (SELECT epoch_us(ts) // 86400000000 AS day, category, CAST(order_amount AS DECIMAL(18,2)) AS amt,
               epoch_us(ts) AS us
        FROM o WHERE ts IS NOT NULL AND category IS NOT NULL AND order_amount IS NOT NULL),
i AS (SELECT day, category, (us - day * 86400000000) // 5000000 + 1 AS k, sum(amt) AS s FROM c GROUP BY ALL),
r AS (SELECT *, sum(s) OVER (PARTITION BY day, category ORDER BY k ROWS UNBOUNDED PRECEDING) AS tot,
             coalesce(lead(k) OVER (PARTITION BY day, category ORDER BY k) - 1, 17280) AS until FROM i),
x AS (SELECT day, category, tot, unnest(range(k, until + 1)) AS kk FROM r),
snap AS (SELECT make_timestamp(day * 86400000000) AS day_start, make_timestamp(day * 86400000000 + kk * 5000000) AS as_of,
                category, CAST(round(tot, 2) AS DECIMAL(38,2)) AS total_amount FROM x)
"""

CATEGORY_SALES_SQL = SNAPSHOTS + "SELECT * FROM snap"

SALES_TOTAL_SQL = SNAPSHOTS + """
SELECT day_start, as_of, 'all' AS category, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount
FROM snap GROUP BY day_start, as_of
"""

TOP_CATEGORIES_SQL = SNAPSHOTS + """
, rk AS (SELECT *, row_number() OVER (PARTITION BY day_start, as_of ORDER BY total_amount DESC, category) AS rank FROM snap)
SELECT day_start, as_of, rank, category, total_amount FROM rk WHERE rank <= 3
"""

SALES_DASHBOARD_SQL = SNAPSHOTS + """
SELECT day_start, as_of, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount,
       list(category ORDER BY total_amount DESC, category)[1:3] AS top_categories,
       list(total_amount ORDER BY total_amount DESC, category)[1:3] AS top_amounts
FROM snap GROUP BY day_start, as_of
"""

DAILY_CATEGORY_TOTALS_SQL = ORDERS + """
SELECT make_timestamp(epoch_us(ts) // 86400000000 * 86400000000) AS day_start, category,
       CAST(round(sum(CAST(order_amount AS DECIMAL(18,2))), 2) AS DECIMAL(38,2)) AS total_amount,
       count(*) AS order_count
FROM o WHERE ts IS NOT NULL AND category IS NOT NULL AND order_amount IS NOT NULL GROUP BY ALL
"""

CATEGORY_HOURLY_ORDERS_SQL = ORDERS + """
SELECT category, date_trunc('hour', ts) AS hour_start, count(*) AS order_count,
       CAST(sum(CAST(order_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_amount
FROM o WHERE ts IS NOT NULL AND category IS NOT NULL AND order_amount IS NOT NULL GROUP BY ALL
"""

BUYER_RFM_SCORES_SQL = ORDERS + """
, b AS (SELECT user_id, max(ts) AS last_order, count(*) AS order_count,
               CAST(sum(CAST(order_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_amount
        FROM o WHERE ts IS NOT NULL AND order_amount IS NOT NULL GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM b
"""

CASES = {
    "ingest_shop_orders": ("ingest_shop_orders", INGEST_SHOP_ORDERS_SQL),
    "category_sales": ("category_sales", CATEGORY_SALES_SQL),
    "sales_total": ("sales_total", SALES_TOTAL_SQL),
    "top_categories": ("top_categories", TOP_CATEGORIES_SQL),
    "sales_dashboard": ("sales_dashboard", SALES_DASHBOARD_SQL),
    "category_hourly_orders": ("category_hourly_orders", CATEGORY_HOURLY_ORDERS_SQL),
    "buyer_rfm_scores": ("buyer_rfm_scores", BUYER_RFM_SCORES_SQL),
}
