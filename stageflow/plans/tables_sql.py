"""DuckDB statements that restate the table-building and late-delivery jobs."""

from __future__ import annotations

from stageflow.functions.sqltext import kpi_select_sql, session_table_cte, typed_events_cte
from stageflow.sources.raw import RAW_COLUMNS

_SAME_TEXTS = " AND ".join(f"r.{c} IS NOT DISTINCT FROM l.{c}" for c in RAW_COLUMNS)

_COMBINED_RAW = f"""
combined_raw AS (
  SELECT * FROM funnel_raw
  UNION ALL
  SELECT * FROM funnel_raw_late l WHERE NOT EXISTS (SELECT 1 FROM funnel_raw r WHERE {_SAME_TEXTS})
)"""

APPEND_LATE_EVENTS_SQL = f"WITH {_COMBINED_RAW},\n{typed_events_cte('combined_raw')}\nSELECT * FROM typed_events"

MERGE_LATE_SESSIONS_SQL = (
    f"WITH {_COMBINED_RAW},\n{typed_events_cte('combined_raw')},\n{session_table_cte()}\nSELECT * FROM session_table"
)

LATE_DELIVERY_IMPACT_SQL = f"""WITH {_COMBINED_RAW},
{typed_events_cte('funnel_raw').replace('typed_events AS', 'typed_before AS', 1)},
{typed_events_cte('combined_raw').replace('typed_events AS', 'typed_after AS', 1)},
{session_table_cte('typed_before', 'sessions_before')},
{session_table_cte('typed_after', 'sessions_after')}
SELECT 'before' AS version, {kpi_select_sql('sessions_before')} FROM sessions_before
UNION ALL
SELECT 'after' AS version, {kpi_select_sql('sessions_after')} FROM sessions_after
"""

_BAD_TIME = r"""(event_time IS NOT NULL AND NOT coalesce(
    regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,7})?')
    AND substr(event_time, 12, 2) <= '23'
    AND try_cast(substr(replace(event_time, 'T', ' '), 1, 26) AS TIMESTAMP) IS NOT NULL, false))"""

_BAD_REVENUE = r"""(revenue IS NOT NULL AND NOT coalesce(
    regexp_full_match(revenue, '-?\d+(\.\d+)?')
    AND length(regexp_replace(regexp_extract(revenue, '^-?(\d+)', 1), '^0+(\d)', '\1')) <= 9
    AND try_cast(round(TRY_CAST(regexp_extract(revenue, '^-?', 0)
        || regexp_replace(regexp_extract(revenue, '^-?(\d+)', 1), '^0+(\d)', '\1')
        || '.' || rpad(regexp_extract(revenue, '\.(\d+)$', 1), 3, '0') AS DECIMAL(12,3)), 2) AS DECIMAL(10,2)) IS NOT NULL,
    false))"""

VALIDATE_AND_QUARANTINE_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN {_BAD_TIME} AND {_BAD_REVENUE} THEN 'bad_time,bad_revenue'
                 WHEN {_BAD_TIME} THEN 'bad_time'
                 WHEN {_BAD_REVENUE} THEN 'bad_revenue' END AS reason
  FROM funnel_raw) q
WHERE reason IS NOT NULL
"""
