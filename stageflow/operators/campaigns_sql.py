"""DuckDB statements that restate the campaign reports."""

from __future__ import annotations

from stageflow.functions.sqltext import over_session_table, over_typed_events, round_ratio_sql

CAMPAIGN_ROI_SQL = over_session_table(f"""
, spent AS (
  SELECT campaign_id, max(name) AS campaign_name, CAST(sum(spend) AS DECIMAL(22,2)) AS spend
  FROM (SELECT campaign_id, max(campaign_name) AS name, max(spend) AS spend FROM campaign_spend GROUP BY campaign_id, spend_date)
  GROUP BY campaign_id
), won AS (
  SELECT campaign_id, count(*) AS sessions, sum(reached_purchase) AS purchases, sum(revenue) AS revenue
  FROM (SELECT DISTINCT ON (session_id) session_id, campaign_id FROM ad_touches
        WHERE session_id IS NOT NULL ORDER BY session_id, touch_time DESC, campaign_id DESC)
  JOIN session_table USING (session_id) GROUP BY campaign_id
)
SELECT campaign_id, campaign_name, spend, CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(purchases, 0) AS BIGINT) AS purchases, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CASE WHEN spend > 0 THEN CAST({round_ratio_sql('revenue * 100', 'spend * 100')} AS DOUBLE) END AS roas,
       CAST({round_ratio_sql('spend * 100', 'coalesce(purchases, 0) * 100')} AS DOUBLE) AS cost_per_purchase
FROM (SELECT campaign_id FROM campaign_spend UNION SELECT campaign_id FROM ad_touches)
LEFT JOIN spent USING (campaign_id) LEFT JOIN won USING (campaign_id)
""")

MULTI_TOUCH_ATTRIBUTION_SQL = over_typed_events("""
, sold AS (
  SELECT row_number() OVER () AS sale, user_id, event_time, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT * FROM typed_events WHERE event_name = 'Purchase')
), clicked AS (
  SELECT sale, campaign_id, revenue, touch_time IS NOT NULL AS click,
         row_number() OVER (PARTITION BY sale ORDER BY touch_time, campaign_id) AS place, count(*) OVER (PARTITION BY sale) AS n
  FROM sold s LEFT JOIN (SELECT DISTINCT user_id, touch_time, campaign_id FROM ad_touches) t
    ON s.user_id = t.user_id AND touch_time BETWEEN event_time - INTERVAL 7 DAY AND event_time
), credit AS (
  SELECT 'first' AS model, campaign_id, 1.0::DOUBLE AS share, revenue FROM clicked WHERE place = 1
  UNION ALL SELECT 'last', campaign_id, 1.0, revenue FROM clicked WHERE place = n
  UNION ALL SELECT 'linear', campaign_id, 1.0::DOUBLE / n, revenue FROM clicked
)
SELECT model, campaign_id, sum(share) AS purchases, sum(share * revenue) AS revenue FROM credit GROUP BY model, campaign_id
""")
