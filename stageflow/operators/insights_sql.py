"""DuckDB statements that restate the dashboard datasets over the session table."""

from __future__ import annotations

from stageflow.functions.sqltext import kpi_select_sql, over_session_table, pct_sql, round_ratio_sql

_DIMS = ("device", "region", "channel", "product_category")

KPI_SUMMARY_SQL = over_session_table(f"SELECT {kpi_select_sql()} FROM session_table")

_SCORECARD = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, {d} AS segment, {kpi_select_sql()} FROM session_table GROUP BY {d}" for d in _DIMS
)

SEGMENT_SCORECARD_SQL = over_session_table(_SCORECARD)

SEGMENT_EXTREMES_SQL = over_session_table(f"""
, sc AS ({_SCORECARD})
, r AS (
  SELECT dimension, segment, conversion_pct,
         row_number() OVER (PARTITION BY dimension ORDER BY conversion_pct DESC, segment ASC) AS rb,
         row_number() OVER (PARTITION BY dimension ORDER BY conversion_pct ASC, segment ASC) AS rw
  FROM sc WHERE segment IS NOT NULL AND conversion_pct IS NOT NULL
)
SELECT dimension,
       max(CASE WHEN rb = 1 THEN segment END) AS best_segment,
       max(CASE WHEN rb = 1 THEN conversion_pct END) AS best_value,
       max(CASE WHEN rw = 1 THEN segment END) AS worst_segment,
       max(CASE WHEN rw = 1 THEN conversion_pct END) AS worst_value,
       CAST(CAST(max(CASE WHEN rb = 1 THEN conversion_pct END) AS DECIMAL(20,2))
            - CAST(max(CASE WHEN rw = 1 THEN conversion_pct END) AS DECIMAL(20,2)) AS DOUBLE) AS gap
FROM r GROUP BY dimension
""")

LEAK_RANKING_SQL = over_session_table(f"""
, l AS (
  SELECT 'Browse to Add to Cart' AS transition, CAST(count_if(reached_browse = 1) AS BIGINT) AS entered,
         CAST(count_if(reached_browse = 1 AND reached_cart = 0) AS BIGINT) AS lost FROM session_table
  UNION ALL SELECT 'Add to Cart to Checkout', CAST(count_if(reached_cart = 1) AS BIGINT),
         CAST(count_if(reached_cart = 1 AND reached_checkout = 0) AS BIGINT) FROM session_table
  UNION ALL SELECT 'Checkout to Purchase', CAST(count_if(reached_checkout = 1) AS BIGINT),
         CAST(count_if(reached_checkout = 1 AND reached_purchase = 0) AS BIGINT) FROM session_table
), p AS (SELECT *, {pct_sql('lost', 'entered')} AS loss_pct FROM l)
SELECT transition, entered, lost, loss_pct,
       CAST(rank() OVER (ORDER BY loss_pct DESC NULLS LAST) AS INTEGER) AS rank_by_rate,
       CAST(rank() OVER (ORDER BY lost DESC) AS INTEGER) AS rank_by_volume
FROM p
""")

REVENUE_AT_STAKE_SQL = over_session_table(f"""
, a AS (
  SELECT CAST(count_if(reached_checkout = 1) AS BIGINT) AS checkouts,
         count_if(reached_purchase = 1) AS buys,
         sum(CASE WHEN reached_purchase = 1 THEN revenue END) AS rev,
         count(CASE WHEN reached_purchase = 1 THEN revenue END) AS n
  FROM session_table
)
SELECT checkouts, {pct_sql('buys', 'checkouts')} AS current_pct,
       CAST(checkouts * 5 AS DOUBLE) / 100 AS extra_purchases,
       CAST({round_ratio_sql('CAST(checkouts AS HUGEINT) * 5 * CAST(rev * 100 AS HUGEINT)', 'n * 100', 0)} * 0.01
            AS DECIMAL(20,2)) AS extra_revenue
FROM a
""")

SEGMENT_GAP_SIZING_SQL = over_session_table(f"""
, a AS (SELECT device, count(*) AS sessions, count_if(reached_purchase = 1) AS p FROM session_table GROUP BY device)
, b AS (SELECT p AS pb, sessions AS sb FROM a ORDER BY CAST(p AS DOUBLE) / sessions DESC LIMIT 1)
SELECT device, CAST(sessions AS BIGINT) AS sessions, {pct_sql('p', 'sessions')} AS conversion_pct,
       CAST({round_ratio_sql('(pb * sessions - p * sb) * 100', 'sb * sessions', 2)} AS DOUBLE) AS gap_points,
       CAST({round_ratio_sql('pb * sessions - p * sb', 'sb', 2)} AS DOUBLE) AS extra_purchases
FROM a, b
""")

SESSION_DAILY_TREND_SQL = over_session_table(
    f"SELECT session_date, {kpi_select_sql()} FROM session_table GROUP BY session_date ORDER BY session_date NULLS FIRST"
)

SESSION_WEEKDAY_VOLUME_SQL = over_session_table(
    f"SELECT day_of_week, {kpi_select_sql()} FROM session_table GROUP BY day_of_week"
)

CATEGORY_STAGE_HEATMAP_SQL = over_session_table("""
SELECT product_category, furthest_stage_num,
       CASE furthest_stage_num WHEN 1 THEN 'Browse' WHEN 2 THEN 'Add to Cart' WHEN 3 THEN 'Checkout'
            WHEN 4 THEN 'Purchase' END AS furthest_stage,
       CAST(count(*) AS BIGINT) AS sessions
FROM session_table GROUP BY product_category, furthest_stage_num
""")

CROSSFILTER_CUBE_SQL = over_session_table(f"""
SELECT device, region, channel, product_category,
       CAST(grouping(device, region, channel, product_category) AS INTEGER) AS grouping_id,
       {kpi_select_sql()}
FROM session_table GROUP BY CUBE (device, region, channel, product_category)
""")

NEW_VS_RETURNING_FUNNEL_SQL = over_session_table(f"""
, r AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'Unknown'
                 WHEN row_number() OVER (PARTITION BY user_id ORDER BY session_start NULLS FIRST, session_id) = 1
                 THEN 'New' ELSE 'Returning' END AS visitor_type
  FROM session_table
)
SELECT visitor_type, {kpi_select_sql('r')} FROM r GROUP BY visitor_type
""")

USER_ROLLUP_SQL = over_session_table("""
SELECT user_id, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count_if(reached_purchase = 1) AS BIGINT) AS converted_sessions,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       min(session_start) AS first_session_start, max(session_start) AS last_session_start,
       CAST(count(DISTINCT session_date) AS BIGINT) AS active_days
FROM session_table WHERE user_id IS NOT NULL GROUP BY user_id
""")
