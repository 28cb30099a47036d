"""DuckDB statements that restate the exact analysis jobs."""

from __future__ import annotations

from stageflow.functions.sqltext import over_session_table, over_typed_events, round_ratio_sql, spelling_key_sql

GAP_SESSIONS_SQL = over_typed_events("""
, e AS (
  SELECT user_id, event_time, event_name,
         lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev_time
  FROM typed_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev_time IS NULL OR event_time > prev_time + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM e
)
SELECT user_id, CAST(seq AS BIGINT) AS session_seq, min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(count(*) AS BIGINT) AS events,
       max(CASE WHEN event_name = 'Purchase' THEN 1 ELSE 0 END)::INTEGER AS reached_purchase
FROM s GROUP BY user_id, seq
""")

_SPEND_DAILY = f"""
spend_daily AS (
  SELECT spend_date, {spelling_key_sql('channel')} AS channel,
         CAST(count(*) AS BIGINT) AS campaigns, CAST(sum(impressions) AS BIGINT) AS impressions,
         CAST(sum(ad_clicks) AS BIGINT) AS ad_clicks, CAST(sum(spend) AS DECIMAL(22,2)) AS spend
  FROM (SELECT campaign_id, spend_date, max(spend) AS spend, max(channel) AS channel,
               max(impressions) AS impressions, max(ad_clicks) AS ad_clicks
        FROM campaign_spend GROUP BY campaign_id, spend_date) c
  GROUP BY 1, 2
)"""

DAILY_CHANNEL_SPEND_SQL = f"WITH {_SPEND_DAILY}\nSELECT * FROM spend_daily"

CHANNEL_ROI_SQL = over_session_table(f"""
, {_SPEND_DAILY}
, sp AS (SELECT channel, CAST(sum(spend) AS DECIMAL(22,2)) AS spend FROM spend_daily
         WHERE channel IS NOT NULL GROUP BY channel)
, se AS (SELECT {spelling_key_sql('channel')} AS channel, count(*) AS sessions,
                count_if(reached_purchase = 1) AS purchases, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
         FROM session_table WHERE channel IS NOT NULL GROUP BY 1)
SELECT coalesce(sp.channel, se.channel) AS channel, sp.spend,
       CAST(coalesce(se.sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(se.purchases, 0) AS BIGINT) AS purchases,
       se.revenue,
       CASE WHEN sp.spend > 0 THEN CAST({round_ratio_sql('se.revenue * 100', 'sp.spend * 100', 2)} AS DOUBLE) END AS roas,
       CAST({round_ratio_sql('sp.spend * 100', 'coalesce(se.purchases, 0) * 100', 2)} AS DOUBLE) AS cost_per_purchase
FROM sp FULL OUTER JOIN se ON sp.channel = se.channel
""")

CONVERSION_RATE_INTERVALS_SQL = over_session_table(
    "\n, c AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS segment, count(*) AS sessions, "
        f"count_if(reached_purchase = 1) AS purchases FROM session_table GROUP BY {d}"
        for d in ("device", "region", "channel", "product_category")
    )
    + """
), v AS (
  SELECT dimension, segment, CAST(sessions AS BIGINT) AS sessions, CAST(purchases AS BIGINT) AS purchases,
         CAST(sessions AS DOUBLE) AS n, CAST(purchases AS DOUBLE) / CAST(sessions AS DOUBLE) AS p,
         CAST(1.959964 AS DOUBLE) * CAST(1.959964 AS DOUBLE) AS zz
  FROM c
)
SELECT dimension, segment, sessions, purchases, p * 100 AS conversion_pct,
       (((p + zz / (2 * n)) / (1 + zz / n)) - (CAST(1.959964 AS DOUBLE) * sqrt(p * (1 - p) / n + zz / (4 * n * n)) / (1 + zz / n))) * 100 AS ci_low_pct,
       (((p + zz / (2 * n)) / (1 + zz / n)) + (CAST(1.959964 AS DOUBLE) * sqrt(p * (1 - p) / n + zz / (4 * n * n)) / (1 + zz / n))) * 100 AS ci_high_pct
FROM v
""")
