"""DuckDB statements that restate the segment findings."""

from __future__ import annotations

from stageflow.functions.sqltext import over_session_table, pct_sql, round_ratio_sql, spelling_key_sql

_LONG = """long AS (
  UNPIVOT (SELECT coalesce(device, '~') AS device, coalesce(region, '~') AS region, coalesce(channel, '~') AS channel,
                  coalesce(product_category, '~') AS product_category, reached_browse, reached_cart, reached_checkout, reached_purchase, revenue
           FROM session_table)
  ON device, region, channel, product_category INTO NAME dimension VALUE value
)"""

FUNNEL_BY_FIRST_TOUCH_SQL = over_session_table(f"""
, {_LONG}
, counted AS (
  SELECT dimension, nullif(value, '~') AS segment, count(*) AS sessions, CAST(sum(reached_browse) AS BIGINT) AS browse,
         CAST(sum(reached_cart) AS BIGINT) AS add_to_cart, CAST(sum(reached_checkout) AS BIGINT) AS checkout, CAST(sum(reached_purchase) AS BIGINT) AS purchase
  FROM long GROUP BY ALL
)
SELECT *, {pct_sql('add_to_cart', 'browse')} AS browse_to_cart_pct, {pct_sql('checkout', 'add_to_cart')} AS cart_to_checkout_pct,
       {pct_sql('purchase', 'checkout')} AS checkout_to_purchase_pct, {pct_sql('purchase', 'browse')} AS overall_conversion_pct
FROM counted
""")

CLEAN_SEGMENT_FINDINGS_SQL = over_session_table(f"""
, {_LONG}
, merged AS (
  SELECT dimension, nullif({spelling_key_sql("nullif(value, '~')")}, '') AS segment, count(DISTINCT nullif(value, '~')) AS spellings,
         count(*) AS sessions, CAST(sum(reached_purchase) AS BIGINT) AS purchases, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
  FROM long GROUP BY 1, 2
), bounds AS (
  SELECT *, purchases / sessions AS p, 1.959964 * 1.959964 / sessions AS w,
         (p + w / 2 - sqrt(w * (p * (1 - p) + w / 4))) / (1 + w) AS low
  FROM merged
), best AS (SELECT DISTINCT ON (dimension) dimension, sessions AS bn, purchases AS bx FROM bounds WHERE segment IS NOT NULL ORDER BY dimension, round(low, 13) DESC, segment)
SELECT dimension, segment, spellings, sessions, purchases, revenue, {pct_sql('purchases', 'sessions')} AS conversion_pct,
       CAST({round_ratio_sql('100 * (bx * sessions - purchases * bn)', 'bn * sessions')} AS DOUBLE) AS gap_points,
       CAST({round_ratio_sql('greatest(bx * sessions - purchases * bn, 0)', 'bn')} AS DOUBLE) AS extra_purchases
FROM merged LEFT JOIN best USING (dimension)
""")
