"""DuckDB SQL fragments that restate the typing and rounding rules.

The library's tests compare each report with an independent SQL statement over the same
input tables; these fragments keep those statements short. Integer arithmetic on HUGEINT
gives the same exact half-away-from-zero rounding as :mod:`stageflow.functions.rounding`.
"""

from __future__ import annotations

from stageflow.functions.text import WHITE_SPACE


def round_ratio_sql(num: str, den: str, scale: int = 2) -> str:
    """``num / den`` (whole numbers) rounded half away from zero, as DECIMAL(38, scale)."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((abs({n}) * {2 * 10**scale} + abs({d})) // (2 * abs({d}))))"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return f"(CASE WHEN ({d}) <> 0 THEN CAST(CAST({q} AS DECIMAL(30,0)) * {unit} AS DECIMAL(38,{scale})) END)"


def pct_sql(n: str, d: str) -> str:
    """``100 * n / d`` rounded half away from zero to 2 places, as DOUBLE."""
    return f"CAST({round_ratio_sql(f'CAST(({n}) AS HUGEINT) * 100', d, 2)} AS DOUBLE)"


def money_mean_sql(total: str, count: str) -> str:
    """Mean of a 2-decimal amount from its sum and count, rounded to DECIMAL(20,2)."""
    cents = round_ratio_sql(f"CAST(({total}) * 100 AS HUGEINT)", count, 0)
    return f"CAST({cents} * 0.01 AS DECIMAL(20,2))"


def minutes_sql(start: str, end: str, scale: int) -> str:
    """Whole-second difference in minutes, rounded half away from zero."""
    return round_ratio_sql(f"date_diff('second', {start}, {end})", "60", scale)


def spelling_key_sql(text: str) -> str:
    """``text`` in lower case without outer white space, non-breaking blanks included."""
    return f"lower(trim({text}, '{WHITE_SPACE}'))"


TYPED_EVENTS_SQL = r"""
typed_events AS (
  SELECT
    user_id,
    session_id,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,7})?')
              AND substr(event_time, 12, 2) <= '23'
         THEN try_cast(substr(replace(event_time, 'T', ' '), 1, 26) AS TIMESTAMP) END AS event_time,
    event AS event_name,
    device,
    region,
    channel,
    product_category,
    CASE WHEN regexp_full_match(revenue, '-?\d+(\.\d+)?')
              AND length(regexp_replace(regexp_extract(revenue, '^-?(\d+)', 1), '^0+(\d)', '\1')) <= 9
         THEN try_cast(round(TRY_CAST(
                regexp_extract(revenue, '^-?', 0)
                || regexp_replace(regexp_extract(revenue, '^-?(\d+)', 1), '^0+(\d)', '\1')
                || '.' || rpad(regexp_extract(revenue, '\.(\d+)$', 1), 3, '0')
              AS DECIMAL(12,3)), 2) AS DECIMAL(10,2)) END AS revenue,
    coalesce(bonus_flag = 'No', false) AS is_purchase
  FROM {raw}
)"""


def typed_events_cte(raw: str = "funnel_raw") -> str:
    return TYPED_EVENTS_SQL.replace("{raw}", raw)


def reached_sql(prefix: str, number: str = "stage_num") -> str:
    """A 0/1 column for each stage, from the stage numbers of a group's events."""
    names = enumerate(("browse", "cart", "checkout", "purchase"), start=1)
    return ", ".join(f"CAST(count(*) FILTER ({number} = {i}) > 0 AS INTEGER) AS {prefix}{name}" for i, name in names)


def staged_sql(events: str = "typed_events") -> str:
    """Events with the number of the stage that their name stands for, NULL for other names."""
    return f"(SELECT e.*, f.stage_num FROM {events} e LEFT JOIN funnel_stages f ON e.event_name = f.event_name)"


#: Furthest stage by name and by number; events of no stage count as the first one.
FURTHEST_SQL = """max(if(stage_num IS NULL, 'Browse', event_name)) AS furthest_stage,
         max(coalesce(stage_num, 1)) AS furthest_stage_num"""

_TOUCH = ("user_id", "device", "region", "channel", "product_category")

SESSION_TABLE_SQL = f"""
{{name}} AS (
  SELECT session_id, {", ".join(f"touch.{c}" for c in _TOUCH)}, session_start, session_end,
         CAST(session_start AS DATE) AS session_date, dayname(session_start) AS day_of_week,
         CAST({{minutes}} AS DECIMAL(12,2)) AS session_duration_mins,
         reached_browse, reached_cart, reached_checkout, reached_purchase,
         {{label}} AS furthest_stage, furthest_stage_num, revenue,
         if(reached_purchase = 1, 'Converted', 'Not Converted') AS converted
  FROM (
    SELECT session_id, min(event_time) AS session_start, max(event_time) AS session_end,
         first({{{{{", ".join(f"'{c}': {c}" for c in _TOUCH)}}}}} ORDER BY event_time NULLS FIRST, {", ".join(f"{c} NULLS FIRST" for c in _TOUCH)}) AS touch,
         {reached_sql("reached_")},
         {FURTHEST_SQL},
         CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
    FROM {{staged}} WHERE session_id IS NOT NULL GROUP BY session_id)
)"""

_ORDINAL_LABEL = "(SELECT any_value(event_name) FROM funnel_stages WHERE stage_num = furthest_stage_num)"


def session_table_cte(events: str = "typed_events", name: str = "session_table", ordinal: bool = False) -> str:
    return SESSION_TABLE_SQL.format(
        staged=staged_sql(events),
        name=name,
        minutes=minutes_sql("session_start", "session_end", 2),
        label=_ORDINAL_LABEL if ordinal else "furthest_stage",
    )


def over_typed_events(body: str, raw: str = "funnel_raw") -> str:
    """A statement whose CTEs start with the typed events of ``raw``."""
    return f"WITH {typed_events_cte(raw)}\n{body}"


def over_session_table(body: str, ordinal: bool = False) -> str:
    """A statement whose CTEs start with the typed events and the session table."""
    return f"WITH {typed_events_cte()},\n{session_table_cte(ordinal=ordinal)}\n{body}"


def kpi_select_sql(src: str = "session_table") -> str:
    """The eight KPI columns over the rows of ``src`` (use with GROUP BY as needed)."""
    buy_rev = f"sum(CASE WHEN {src}.reached_purchase = 1 THEN {src}.revenue END)"
    buy_n = f"count(CASE WHEN {src}.reached_purchase = 1 THEN {src}.revenue END)"
    return f"""CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum({src}.reached_browse) AS BIGINT) AS browses,
       CAST(sum({src}.reached_cart) AS BIGINT) AS carts,
       CAST(sum({src}.reached_checkout) AS BIGINT) AS checkouts,
       CAST(sum({src}.reached_purchase) AS BIGINT) AS purchases,
       {pct_sql(f'sum({src}.reached_purchase)', 'count(*)')} AS conversion_pct,
       CAST(sum({src}.revenue) AS DECIMAL(20,2)) AS total_revenue,
       {money_mean_sql(buy_rev, buy_n)} AS avg_order_value"""
