"""DuckDB statements that restate the event flow, the stage-list funnels and the cross-selling report."""

from __future__ import annotations

from stageflow.functions.sqltext import over_typed_events, pct_sql

SESSION_EVENT_FLOW_SQL = over_typed_events(f"""
, seen AS (SELECT DISTINCT session_id, event_time, event_name FROM typed_events WHERE session_id IS NOT NULL AND event_time IS NOT NULL)
, placed AS (
  SELECT session_id, event_name, row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_name NULLS FIRST) AS place FROM seen
), steps AS (
  SELECT coalesce(a.session_id, b.session_id) AS session_id,
         if(a.place IS NULL, '(start)', a.event_name) AS from_event, if(b.place IS NULL, '(exit)', b.event_name) AS to_event
  FROM placed a FULL JOIN placed b ON a.session_id = b.session_id AND b.place = a.place + 1
), flow AS (
  SELECT from_event, to_event, count(*) AS transitions, count(DISTINCT session_id) AS sessions FROM steps GROUP BY ALL
)
SELECT *, {pct_sql('transitions', 'sum(transitions) OVER (PARTITION BY from_event)')} AS share_pct FROM flow
""")

CUSTOM_STAGE_FUNNELS_SQL = over_typed_events(f"""
, lists(funnel, stage_order, stage) AS (VALUES
  ('search', 1, 'Search'), ('search', 2, 'Browse'), ('search', 3, 'Add to Cart'), ('search', 4, 'Checkout'), ('search', 5, 'Purchase'),
  ('express', 1, 'Browse'), ('express', 2, 'Checkout'), ('express', 3, 'Purchase'), ('refund', 1, 'Purchase'), ('refund', 2, 'Refund')
), had AS (SELECT DISTINCT session_id, event_name FROM typed_events WHERE session_id IS NOT NULL)
, counted AS (
  SELECT l.funnel, l.stage_order, l.stage, count(h.session_id) AS sessions, count(h.session_id) - count(n.session_id) AS remaining, f.stage AS next_stage
  FROM lists l LEFT JOIN had h ON h.event_name = l.stage
  LEFT JOIN lists f ON f.funnel = l.funnel AND f.stage_order = l.stage_order + 1
  LEFT JOIN had n ON n.event_name = f.stage AND n.session_id = h.session_id GROUP BY ALL
)
SELECT c.funnel, c.stage_order, c.stage, c.sessions, if(c.next_stage IS NULL, NULL, c.remaining) AS left_before_next,
       {pct_sql('c.sessions', 'p.sessions')} AS step_pct, {pct_sql('c.sessions', 'o.sessions')} AS overall_pct
FROM counted c JOIN counted o ON o.funnel = c.funnel AND o.stage_order = 1
LEFT JOIN counted p ON p.funnel = c.funnel AND p.stage_order = c.stage_order - 1
""")

CATEGORY_CROSS_SELL_SQL = over_typed_events("""
, buys AS (
  SELECT DISTINCT user_id, product_category AS category FROM typed_events
  WHERE event_name = 'Purchase' AND user_id IS NOT NULL AND product_category IS NOT NULL
), per_category AS (SELECT category, count(*) AS buyers FROM buys GROUP BY category)
, pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS buyers_both
  FROM buys a JOIN buys b ON a.user_id = b.user_id AND a.category < b.category GROUP BY ALL
)
SELECT category_a, category_b, a.buyers AS buyers_a, b.buyers AS buyers_b, buyers_both,
       buyers_both * (SELECT count(DISTINCT user_id) FROM buys)::DOUBLE / (a.buyers::DOUBLE * b.buyers) AS lift
FROM pairs JOIN per_category a ON a.category = category_a JOIN per_category b ON b.category = category_b
""")
