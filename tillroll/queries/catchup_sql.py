"""DuckDB reference SQL for the queries in `catchup`."""

from tillroll.queries.common_sql import (
    CHECKPOINT,
    DAY,
    DEFAULT_START,
    FIRST_EVENTS,
    HALF_HOUR,
    TRANSACTION_COLUMNS,
    combination_summaries,
    facet_summaries,
    finished_windows,
    in_finished_windows,
    with_half_hour_window,
    iso,
    utc,
)
from tillroll.queries.documents_sql import EXPORTED_ORDERS

_PENDING_ROWS = in_finished_windows(CHECKPOINT)
_PURGE_CUTOFF = f"(SELECT max(w) - 30 * {DAY} FROM ({_PENDING_ROWS}))"
_HAS_FACET = "coalesce(sloc, cic, sty) IS NOT NULL"
_SAVES_WITH_IDS = "(SELECT save_id, coalesce(job_id, 'save-' || save_id) AS id, job_id, end_time FROM job_saves)"
_INTERRUPTED_RUN_START = "(SELECT epoch_us(coalesce(max(end_time), '2024-04-04 23:00:00Z')) FROM job_details)"

PENDING_FACET_SUMMARIES = facet_summaries(_PENDING_ROWS)

PENDING_COMBINATION_SUMMARIES = combination_summaries(_PENDING_ROWS)

PENDING_DOCUMENT_SUMMARIES = combination_summaries(
    in_finished_windows(CHECKPOINT, f"({EXPORTED_ORDERS})")
)

FIRST_RUN_SUMMARIES = facet_summaries(in_finished_windows(DEFAULT_START))

RECOVERED_WINDOW_TOTALS = f"""
SELECT make_timestamp(w) AS window_start, count(DISTINCT (outlet_id, cur)) AS summaries,
       count(sloc) AS location_total, count(cic) AS card_total, count(sty) AS type_total
FROM ({in_finished_windows(_INTERRUPTED_RUN_START)})
WHERE {_HAS_FACET}
GROUP BY w"""

SCHEDULED_SUMMARIES = combination_summaries(f"""
    SELECT * FROM ({with_half_hour_window(FIRST_EVENTS)})
    WHERE w >= epoch_us(TIMESTAMP '2024-03-01') AND epoch_us(arrived_at) <= (
        SELECT min(epoch_us(clock::TIMESTAMP))
        FROM (VALUES ('2024-03-15 00:05'), ('2024-03-29 00:05'), ('2024-04-12 00:05')) runs(clock)
        WHERE w + {HALF_HOUR} < epoch_us(clock::TIMESTAMP)
    )""")

RUN_REPORTS = f"""
WITH pending AS ({_PENDING_ROWS}),
written AS (
    SELECT 'facet' AS job, count(DISTINCT (w, outlet_id, cur)) AS summaries FROM pending WHERE {_HAS_FACET}
    UNION ALL SELECT 'combination', count(DISTINCT (w, outlet_id)) FROM pending
),
taken AS (SELECT count(*) AS windows FROM {finished_windows(CHECKPOINT)})
SELECT job,
       (FROM taken) AS windows,
       (SELECT count(DISTINCT w) FROM pending) AS windows_with_rows,
       summaries,
       make_timestamp({CHECKPOINT} + (FROM taken) * {HALF_HOUR}) AS new_checkpoint,
       make_timestamp({_PURGE_CUTOFF}) AS purge_cutoff,
       (SELECT count(*) FROM transactions WHERE epoch_us(ts) <= {_PURGE_CUTOFF}) AS purged
FROM written"""

WINDOW_BACKLOG = f"""
SELECT row_number() OVER (ORDER BY w) AS window_no, {iso("w")} AS startTime, {iso(f"w + {HALF_HOUR}")} AS endTime,
       count(ts) AS row_count, count(DISTINCT outlet_id) AS outlets
FROM {finished_windows(CHECKPOINT)} LEFT JOIN transactions ON epoch_us(ts) BETWEEN w AND w + {HALF_HOUR}
GROUP BY w"""

PURGE_PREVIEW = f"""
SELECT outlet_id, make_timestamp(cutoff) AS purge_cutoff,
       count(*) FILTER (expired) AS purged,
       count(*) FILTER (NOT expired) AS kept,
       count(*) - count(ts) AS undated,
       min({utc("ts")}) FILTER (NOT expired) AS oldest_kept
FROM (
    SELECT *, coalesce(epoch_us(ts) <= cutoff, false) AS expired
    FROM (SELECT *, {_PURGE_CUTOFF} AS cutoff FROM transactions)
)
GROUP BY outlet_id, cutoff"""

RETAINED_TRANSACTIONS = f"""
SELECT {TRANSACTION_COLUMNS} FROM transactions t WHERE t.ts IS NULL OR t.ts > TIMESTAMPTZ '2024-03-12 12:00:00Z'"""

UPSERTED_CHECKPOINTS = f"""
WITH last_saves AS (
    SELECT * FROM {_SAVES_WITH_IDS} WHERE job_id IS NOT NULL OR end_time IS NOT NULL
    QUALIFY save_id = max(save_id) OVER (PARTITION BY id)
)
SELECT id AS job_id, {utc("end_time")} AS end_time,
       if(id IN (SELECT job_id FROM job_details), 'updated', 'inserted') AS outcome
FROM last_saves
UNION ALL
SELECT job_id, {utc("end_time")}, 'untouched' FROM job_details WHERE job_id NOT IN (SELECT id FROM last_saves)"""

LOGGED_CHECKPOINTS = f"""
WITH records AS (
    SELECT * FROM (
        SELECT job_id, end_time, NULL AS save_id FROM job_details
        UNION ALL SELECT id, end_time, save_id FROM {_SAVES_WITH_IDS}
    )
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY save_id NULLS FIRST) = 1
)
SELECT job_id, {utc("end_time")} AS end_time, save_id,
       r.end_time IS NOT NULL AND row_number() OVER (ORDER BY r.end_time DESC NULLS LAST, job_id) = 1 AS is_latest
FROM records r"""
