"""DuckDB statements that restate the change breakdown and the recovery of abandoned sessions."""

from __future__ import annotations

from stageflow.functions.sqltext import over_session_table, pct_sql, spelling_key_sql

CONVERSION_CHANGE_BREAKDOWN_SQL = over_session_table(f"""
, halves AS (
  SELECT *, if(session_date < DATE '2026-02-16', 1, 2) AS half FROM session_table WHERE session_date BETWEEN DATE '2026-02-02' AND DATE '2026-03-01'
), totals AS (
  SELECT count(*) FILTER (half = 1) AS all_1, count(*) FILTER (half = 2) AS all_2,
         avg(reached_purchase) FILTER (half = 1) AS rate_1, avg(reached_purchase) FILTER (half = 2) AS rate_2 FROM halves
), tagged AS (
  SELECT 'device' AS dimension, device AS value, half, reached_purchase FROM halves UNION ALL
  SELECT 'region', region, half, reached_purchase FROM halves UNION ALL
  SELECT 'channel', channel, half, reached_purchase FROM halves UNION ALL
  SELECT 'product_category', product_category, half, reached_purchase FROM halves
), parts AS (
  SELECT dimension, nullif({spelling_key_sql('value')}, '') AS segment, count(*) FILTER (half = 1) AS sessions_1, count(*) FILTER (half = 2) AS sessions_2,
         avg(reached_purchase) FILTER (half = 1) AS own_1, avg(reached_purchase) FILTER (half = 2) AS own_2
  FROM tagged GROUP BY 1, 2
)
SELECT dimension, segment, sessions_1, sessions_2,
       100 * (sessions_2 / nullif(all_2, 0) - sessions_1 / nullif(all_1, 0)) * (coalesce(own_1, own_2) + coalesce(own_2, own_1) - rate_1 - rate_2) / 2 AS mix_points,
       100 * (coalesce(own_2, own_1) - coalesce(own_1, own_2)) * (sessions_1 / nullif(all_1, 0) + sessions_2 / nullif(all_2, 0)) / 2 AS rate_points
FROM parts, totals
""")

ABANDONMENT_RECOVERY_SQL = over_session_table(f"""
, lost AS (
  SELECT *, if(reached_checkout = 1, 'Reached checkout, left before purchase', 'Added to cart, left before checkout') AS abandonment_type,
         session_end + INTERVAL 7 DAY <= (SELECT max(session_end) FROM session_table) AS is_followed
  FROM session_table WHERE reached_purchase = 0 AND user_id IS NOT NULL AND session_end IS NOT NULL AND (reached_checkout = 1 OR reached_cart = 1)
), back AS (
  SELECT l.session_id, first({{'device': b.device}} ORDER BY b.session_start, b.session_id) AS visit
  FROM lost l JOIN session_table b ON b.user_id = l.user_id AND b.reached_purchase = 1
   AND b.session_start > l.session_end AND b.session_start <= l.session_end + INTERVAL 7 DAY
  WHERE l.is_followed GROUP BY l.session_id
), counted AS (
  SELECT abandonment_type, device, count(*) AS sessions, count(*) FILTER (is_followed) AS followed, count(back.session_id) AS recovered,
         count(*) FILTER (back.session_id IS NOT NULL AND visit.device IS DISTINCT FROM device) AS other_device
  FROM lost LEFT JOIN back USING (session_id) GROUP BY 1, 2
)
SELECT *, {pct_sql('recovered', 'followed')} AS recovery_pct FROM counted
""")
