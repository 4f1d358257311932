"""DuckDB reference SQL for the queries in `orders`."""

from tillroll.queries.common_sql import (
    EVENT_COLUMNS,
    FIRST_EVENTS,
    HALF_HOUR,
    LAST_EVENTS,
    TRANSACTION_COLUMNS,
    TS_HALF_HOUR,
    combination_summaries,
    with_half_hour_window,
    iso,
)

DEDUPLICATED_EVENTS = f"""
SELECT {EVENT_COLUMNS}, count(*) OVER same_order AS deliveries
FROM order_events e
WINDOW same_order AS (PARTITION BY order_id, if(order_id IS NULL, event_id, 0))
QUALIFY row_number() OVER (same_order ORDER BY e.arrived_at, event_id) = 1"""

MERGED_TRANSACTIONS = f"""
WITH stored AS (SELECT {TRANSACTION_COLUMNS} FROM transactions),
latest AS (SELECT {TRANSACTION_COLUMNS} FROM {LAST_EVENTS}),
changed AS (FROM latest EXCEPT FROM stored)
SELECT *, if(order_id IN (SELECT order_id FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (order_id)"""

LATE_SHARES = f"""
SELECT outlet_id, grace_minutes, count(*) AS order_count,
       count(*) FILTER (epoch_us(arrived_at) > w + {HALF_HOUR} + grace_minutes * 60000000::BIGINT) AS late_count,
       late_count / order_count AS late_share
FROM (SELECT *, unnest([0, 5, 60, 1440]) AS grace_minutes FROM ({with_half_hour_window(FIRST_EVENTS)}))
GROUP BY outlet_id, grace_minutes"""

REPAIRED_SUMMARIES = f"""
WITH late AS (SELECT * EXCLUDE (event_id, arrived_at) FROM {FIRST_EVENTS} ANTI JOIN transactions USING (order_id)),
everything AS (FROM transactions UNION ALL BY NAME FROM late),
touched AS (SELECT w, outlet_id, count(*) AS late_count FROM ({with_half_hour_window("late")}) GROUP BY ALL)
SELECT summaries.*, late_count
FROM ({combination_summaries(with_half_hour_window("everything"))}) summaries
JOIN touched ON startTime = {iso("w")} AND outletId IS NOT DISTINCT FROM outlet_id"""

REFRESHED_SUMMARIES = combination_summaries(
    with_half_hour_window(f"({MERGED_TRANSACTIONS})")
)


def _unpivot_fields(events: str) -> str:
    return f"""(
    FROM (SELECT * REPLACE ({TS_HALF_HOUR}::VARCHAR AS ts), outlet_id AS outlet FROM {events})
    UNPIVOT INCLUDE NULLS (value FOR field IN (ts, outlet_id, cur, cha, sloc, cic, sty))
)"""


CORRECTED_FIELDS = f"""
SELECT old.outlet AS outlet_id, field, count(*) AS order_count,
       count(new.value) FILTER (old.value IS NULL) AS filled,
       count(old.value) FILTER (new.value IS NULL) AS cleared,
       count(*) FILTER (old.value != new.value) AS changed
FROM {_unpivot_fields(FIRST_EVENTS)} old JOIN {_unpivot_fields(LAST_EVENTS)} new USING (order_id, field)
GROUP BY old.outlet, field"""
