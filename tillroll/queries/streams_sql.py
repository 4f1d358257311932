"""DuckDB reference SQL for the results of the queries in `streams` after a full replay."""

from tillroll.queries.common_sql import (
    HALF_HOUR,
    HOUR,
    LAST_EVENTS,
    TS_DAY,
    combination_summaries,
    facet_summaries,
    with_half_hour_window,
    utc,
)
from tillroll.queries.documents_sql import DECODED_LINES
from tillroll.queries.orders_sql import DEDUPLICATED_EVENTS

_CLOSED_WINDOW_ORDERS = f"""
    SELECT * FROM ({with_half_hour_window("order_events")})
    WHERE order_id IS NOT NULL AND epoch_us(arrived_at) - epoch_us(ts) BETWEEN 0 AND {HOUR} - 1
    QUALIFY row_number() OVER (PARTITION BY w, order_id ORDER BY arrived_at, event_id) = 1
        AND w + {HALF_HOUR} + {HOUR} <= max(epoch_us(ts)) OVER ()"""

CLOSED_FACET_SUMMARIES = facet_summaries(_CLOSED_WINDOW_ORDERS)

CLOSED_COMBINATION_SUMMARIES = combination_summaries(_CLOSED_WINDOW_ORDERS)

STORED_ORDERS = f"SELECT * EXCLUDE (deliveries) FROM ({DEDUPLICATED_EVENTS})"

EXPORT_INGEST_COUNTS = f"""
SELECT export_name, count(*) AS line_count,
       count(*) FILTER (status = 'ok') AS stored, count(*) FILTER (status != 'ok') AS quarantined,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({DECODED_LINES}) JOIN transaction_docs USING (line_id)
GROUP BY export_name"""

CORRECTED_DAILY_COUNTS = f"""
SELECT {TS_DAY} AS utc_day, outlet_id, cur, cha, count(*) AS order_count,
       count(*) FILTER (sty = 'NEW') AS new_count, count(*) FILTER (sty = 'RETURNING') AS returning_count
FROM {LAST_EVENTS}
WHERE ts IS NOT NULL
GROUP BY ALL"""

SLIDING_VOLUMES = f"""
SELECT make_timestamp(starts) AS window_start, make_timestamp(starts + 2 * {HOUR}) AS window_end, outlet_id,
       count(*) AS row_count, count(*) FILTER (sty = 'NEW') AS new_count,
       count(*) FILTER (sloc != cic) AS cross_border_count
FROM (SELECT *, w - unnest([0, 1, 2, 3]) * {HALF_HOUR} AS starts FROM ({with_half_hour_window("transactions")}))
GROUP BY ALL"""

INACTIVITY_ALERTS = f"""
SELECT outlet_id, arrival AS silent_from, lead(arrival) OVER (PARTITION BY outlet_id ORDER BY arrival) AS resumed_at
FROM (SELECT DISTINCT outlet_id, {utc("arrived_at")} AS arrival FROM order_events)
QUALIFY outlet_id IS NOT NULL AND coalesce(resumed_at, max(arrival) OVER ()) > arrival + INTERVAL 6 HOURS"""
