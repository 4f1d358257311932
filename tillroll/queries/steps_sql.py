"""DuckDB reference SQL for the queries in `steps`."""

from tillroll.queries.common_sql import (
    CHANNEL_ENTRY,
    CHECKPOINT,
    HALF_HOUR,
    HISTOGRAMS,
    LABEL,
    TRANSACTION_COLUMNS,
    TS_HALF_HOUR,
    facet_rows,
    finished_windows,
    floor_to,
    histogram,
    in_finished_windows,
    with_half_hour_window,
    iso,
    summary_header,
    utc,
)
from tillroll.queries.rollups_sql import full_outer_join_histograms_sql

_NEXT_CHECKPOINT = f"({CHECKPOINT} + (SELECT count(*) FROM {finished_windows(CHECKPOINT)}) * {HALF_HOUR})"
_SELECT_WINDOW_BOUNDS = f"SELECT order_id, {utc('ts')} AS ts, {iso('w')} AS startTime, {iso(f'w + {HALF_HOUR}')} AS endTime"

PENDING_TRANSACTIONS = f"""
SELECT {TRANSACTION_COLUMNS} FROM transactions t WHERE epoch_us(t.ts) BETWEEN {CHECKPOINT} AND {_NEXT_CHECKPOINT}"""

CHECKPOINT_PROGRESS = f"""
SELECT outlet_id,
       count(*) FILTER (epoch_us(ts) < old) AS before_checkpoint,
       count(*) FILTER (epoch_us(ts) BETWEEN old AND new) AS pending,
       count(*) FILTER (epoch_us(ts) > new) AS unfinished,
       count(*) - count(ts) AS undated
FROM (SELECT *, {CHECKPOINT} AS old, {_NEXT_CHECKPOINT} AS new FROM transactions)
GROUP BY outlet_id"""

HALF_HOUR_BOUNDS = (
    f"{_SELECT_WINDOW_BOUNDS} FROM ({with_half_hour_window('transactions')})"
)

INCLUSIVE_WINDOW_BOUNDS = f"""
{_SELECT_WINDOW_BOUNDS}
FROM (
    SELECT *, origin + {floor_to("epoch_us(ts) - origin", HALF_HOUR)} - unnest([0, {HALF_HOUR}]) AS w
    FROM (SELECT *, {CHECKPOINT} AS origin FROM transactions)
) t
WHERE epoch_us(t.ts) BETWEEN w AND w + {HALF_HOUR}"""

TRANSACTION_DEADLINES = f"""
SELECT order_id, {utc("ts")} AS ts, make_timestamp({TS_HALF_HOUR} + {HALF_HOUR}) AS window_end,
       {utc("ts")} + INTERVAL 30 DAYS AS expires_at
FROM transactions"""

TRANSACTION_FACETS = f"SELECT order_id, facet, name FROM {facet_rows('transactions')}"

FACET_COUNTS = f"""
SELECT outlet_id, cur, cha, facet, name, count(*) AS row_count FROM {facet_rows("transactions")} GROUP BY ALL"""


def _facet_histogram_sql(facet: str, column: str) -> str:
    return f"""
SELECT outlet_id, cur, cha, {histogram(facet)} AS {column}
FROM (SELECT *, row_count AS n FROM ({FACET_COUNTS}) WHERE facet = '{facet}')
GROUP BY outlet_id, cur, cha"""


SHOPPER_LOCATIONS = _facet_histogram_sql("sloc", "shopperLocations")

CARD_COUNTRIES = _facet_histogram_sql("cic", "cardIssuingCountries")

SHOPPER_TYPES = _facet_histogram_sql("sty", "shopperTypes")

CHANNEL_HISTOGRAMS = f"""
SELECT outlet_id, cur, cha, {HISTOGRAMS}
FROM (SELECT *, row_count AS n FROM ({FACET_COUNTS}))
GROUP BY outlet_id, cur, cha"""

SPLIT_ENTRY_SUMMARIES = f"""
SELECT {summary_header()},
       to_json(list(
           {CHANNEL_ENTRY} ORDER BY cha NULLS FIRST, shopperLocations NULLS FIRST, cardIssuingCountries NULLS FIRST
       ))::VARCHAR AS paymentTransactions
FROM ({full_outer_join_histograms_sql(in_finished_windows(CHECKPOINT))})
GROUP BY w, outlet_id, cur"""

TRANSACTION_LABELS = f"SELECT order_id, {LABEL} AS label FROM transactions"

COMBINATION_COUNTS = "SELECT outlet_id, cha, cur, sloc, sty, cic, count(*) AS row_count FROM transactions GROUP BY ALL"

OUTLET_COMBINATIONS = f"""
SELECT outlet_id, list_sort(list({{'name': {LABEL}, 'count': row_count}})) AS filters
FROM ({COMBINATION_COUNTS})
GROUP BY outlet_id"""
