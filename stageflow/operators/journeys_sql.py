"""DuckDB statements that restate the journey reports (stage dwell times and weekly visitor
cohorts) over the same input tables."""

from __future__ import annotations

from stageflow.functions.sqltext import over_session_table, pct_sql, round_ratio_sql

STAGE_DWELL_TIMES_SQL = over_session_table(f"""
, t AS (
  SELECT session_id,
         min(CASE WHEN event_name = 'Browse' THEN event_time END) AS t_browse,
         min(CASE WHEN event_name = 'Add to Cart' THEN event_time END) AS t_cart,
         min(CASE WHEN event_name = 'Checkout' THEN event_time END) AS t_checkout,
         min(CASE WHEN event_name = 'Purchase' THEN event_time END) AS t_purchase
  FROM typed_events WHERE session_id IS NOT NULL GROUP BY session_id
), d AS (
  SELECT 1 AS step_order, 'Browse to Add to Cart' AS step, s.device,
         date_diff('second', t.t_browse, t.t_cart) AS secs
  FROM t JOIN session_table s USING (session_id)
  UNION ALL
  SELECT 2, 'Add to Cart to Checkout', s.device, date_diff('second', t.t_cart, t.t_checkout)
  FROM t JOIN session_table s USING (session_id)
  UNION ALL
  SELECT 3, 'Checkout to Purchase', s.device, date_diff('second', t.t_checkout, t.t_purchase)
  FROM t JOIN session_table s USING (session_id)
), timed AS (
  SELECT * FROM d WHERE secs IS NOT NULL
), ranked AS (
  SELECT step_order, step, device, secs,
         row_number() OVER (PARTITION BY step_order, step, device ORDER BY secs) AS rn,
         count(*) OVER (PARTITION BY step_order, step, device) AS n
  FROM timed WHERE secs >= 0
), mids AS (
  SELECT step_order, step, device,
         min(CASE WHEN rn = (n + 1) // 2 THEN secs END) + min(CASE WHEN rn = n // 2 + 1 THEN secs END) AS mid_sum
  FROM ranked GROUP BY step_order, step, device
), counts AS (
  SELECT step_order, step, device, count(*) AS sessions,
         count(CASE WHEN secs >= 0 THEN 1 END) AS in_order_sessions,
         sum(CASE WHEN secs >= 0 THEN secs END) AS total_secs
  FROM timed GROUP BY step_order, step, device
)
SELECT CAST(c.step_order AS INTEGER) AS step_order, c.step, c.device,
       CAST(c.sessions AS BIGINT) AS sessions,
       CAST(c.in_order_sessions AS BIGINT) AS in_order_sessions,
       CAST({round_ratio_sql('c.total_secs', 'c.in_order_sessions * 60', 2)} AS DOUBLE) AS avg_dwell_mins,
       CAST({round_ratio_sql('m.mid_sum', '120', 2)} AS DOUBLE) AS median_dwell_mins
FROM counts c LEFT JOIN mids m
  ON c.step_order = m.step_order AND c.step = m.step AND c.device IS NOT DISTINCT FROM m.device
""")

WEEKLY_VISITOR_COHORTS_SQL = over_session_table(f"""
, vw AS (
  SELECT user_id, CAST(date_trunc('week', session_start) AS DATE) AS week, max(reached_purchase) AS buy
  FROM session_table WHERE user_id IS NOT NULL AND session_start IS NOT NULL
  GROUP BY user_id, CAST(date_trunc('week', session_start) AS DATE)
), placed AS (
  SELECT week, buy, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM vw
), cells AS (
  SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS week_offset,
         count(*) AS active_visitors, count(CASE WHEN buy = 1 THEN 1 END) AS converting_visitors
  FROM placed GROUP BY 1, 2
)
SELECT c.cohort_week, c.week_offset,
       CAST(s.active_visitors AS BIGINT) AS cohort_visitors,
       CAST(c.active_visitors AS BIGINT) AS active_visitors,
       CAST(c.converting_visitors AS BIGINT) AS converting_visitors,
       {pct_sql('c.active_visitors', 's.active_visitors')} AS active_pct,
       {pct_sql('c.converting_visitors', 's.active_visitors')} AS converting_pct
FROM cells c JOIN cells s ON s.cohort_week = c.cohort_week AND s.week_offset = 0
""")
