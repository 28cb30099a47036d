"""DuckDB statements that restate the revenue reports, used as independent checks."""

from __future__ import annotations

from stageflow.functions.sqltext import money_mean_sql, over_typed_events


def revenue_by_sql(segment: str) -> str:
    return over_typed_events(f"""
SELECT {segment}, CAST(count(DISTINCT session_id) AS BIGINT) AS purchases,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue,
       {money_mean_sql('sum(revenue)', 'count(revenue)')} AS avg_order_value,
       CAST(min(revenue) AS DECIMAL(20,2)) AS min_order_value,
       CAST(max(revenue) AS DECIMAL(20,2)) AS max_order_value
FROM typed_events WHERE event_name = 'Purchase' GROUP BY {segment}
ORDER BY total_revenue DESC NULLS LAST
""")


REVENUE_BY_CHANNEL_SQL = revenue_by_sql("channel")
REVENUE_BY_DEVICE_SQL = revenue_by_sql("device")
REVENUE_BY_CATEGORY_SQL = revenue_by_sql("product_category")
REVENUE_BY_REGION_SQL = revenue_by_sql("region")
