"""DuckDB statements that restate the load audits."""

from __future__ import annotations

from stageflow.functions.sqltext import over_typed_events
from stageflow.sources.raw import RAW_COLUMNS

DUPLICATE_EVENTS_SQL = over_typed_events("""
SELECT user_id, session_id, event_name, CAST(count(*) AS BIGINT) AS cnt
FROM typed_events GROUP BY user_id, session_id, event_name HAVING count(*) > 1
""")

_AUDITED = {"null_user": "user_id", "null_session": "session_id", "null_time": "event_time", "null_event": "event_name", "null_revenue": "revenue"}

NULL_PROFILE_SQL = over_typed_events(
    "SELECT " + ", ".join(f"count(*) - count({column}) AS {name}" for name, column in _AUDITED.items()) + " FROM typed_events"
)

EVENT_DISTRIBUTION_SQL = over_typed_events("""
SELECT event_name, CAST(count(*) AS BIGINT) AS event_count
FROM typed_events GROUP BY event_name ORDER BY event_count DESC
""")


def _malformed_row(col: str) -> str:
    typed = {"event_time": "event_time", "revenue": "revenue"}
    if col in typed:
        bad = (f"(SELECT count({col}) FROM funnel_raw) - (SELECT count({typed[col]}) FROM typed_events)")
    else:
        bad = "0"
    return (
        f"SELECT '{col}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) - count({col}) AS BIGINT) AS null_texts, CAST({bad} AS BIGINT) AS bad_texts FROM funnel_raw"
    )


MALFORMED_VALUE_PROFILE_SQL = over_typed_events("\n" + "\nUNION ALL\n".join(_malformed_row(c) for c in RAW_COLUMNS))

DEDUPLICATE_EVENTS_SQL = over_typed_events("SELECT DISTINCT * FROM typed_events")

SEGMENT_VALUE_COUNTS_SQL = over_typed_events(
    "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS dimension, {c} AS value, CAST(count(*) AS BIGINT) AS events, "
        f"CAST(count(DISTINCT session_id) AS BIGINT) AS sessions FROM typed_events GROUP BY {c}"
        for c in ("device", "region", "channel", "product_category")
    )
)

INGEST_TYPED_EVENTS_SQL = over_typed_events("SELECT * FROM typed_events")

READ_RAW_EVENTS_SQL = "SELECT * FROM funnel_raw"
