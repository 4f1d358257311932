"""DuckDB reference SQL for the queries in `dashboards`."""

from tillroll.queries.common_sql import (
    COMBINATION_DOCUMENTS,
    DAY,
    HALF_HOUR,
    HISTOGRAMS,
    TS_DAY,
    TS_WEEK,
    combination_items,
    facet_rows,
    floor_to,
    with_half_hour_window,
    utc,
)

_MATCHES_FILTERS = " AND ".join(
    f"(r.{dim} IS NULL OR r.{dim} = x.{dim})"
    for dim in ("cur", "cha", "sloc", "cic", "sty")
)
_CONTAINS_WINDOW = """r.outlet_id = x.outlet_id
    AND (from_time IS NULL OR from_time <= start_time::TIMESTAMPTZ)
    AND (to_time IS NULL OR end_time::TIMESTAMPTZ <= to_time)"""
_HALF_HOUR_COUNTS = f"(SELECT outlet_id, w, count(*) AS n FROM ({with_half_hour_window('transactions')}) GROUP BY ALL)"

REQUESTED_HISTOGRAMS = f"""
WITH matches AS (
    SELECT request_id, x.sloc, x.cic, x.sty
    FROM summary_requests r JOIN transactions x ON r.outlet_id = x.outlet_id
    WHERE ts BETWEEN coalesce(from_time, ts) AND coalesce(to_time, ts) AND {_MATCHES_FILTERS}
),
totals AS (SELECT request_id, count(*) AS n FROM matches GROUP BY ALL),
lists AS (
    SELECT request_id, {HISTOGRAMS}
    FROM (SELECT request_id, facet, name, count(*) AS n FROM {facet_rows("matches")} GROUP BY ALL)
    GROUP BY request_id
)
SELECT request_id, coalesce(n, 0) AS row_count, shopperLocations, cardIssuingCountries, shopperTypes
FROM summary_requests LEFT JOIN totals USING (request_id) LEFT JOIN lists USING (request_id)"""

REQUESTED_DOCUMENTS = f"""
SELECT request_id, summary_id, x.outlet_id AS outletId, start_time AS startTime, end_time AS endTime,
       to_json(payment_transactions)::VARCHAR AS paymentTransactions, filters
FROM summary_requests r JOIN summary_archive x ON {_CONTAINS_WINDOW}"""

REQUESTED_COUNTS = f"""
SELECT request_id, coalesce(sum(n), 0)::BIGINT AS row_count, count(DISTINCT summary_id) AS windows
FROM summary_requests LEFT JOIN (
    SELECT request_id, summary_id, n
    FROM summary_requests r JOIN {combination_items(COMBINATION_DOCUMENTS)} x ON {_CONTAINS_WINDOW} AND {_MATCHES_FILTERS}
) USING (request_id)
GROUP BY request_id"""

MOST_COMMON_COMBINATIONS = """
SELECT outlet_id,
       row_number() OVER (
           PARTITION BY outlet_id
           ORDER BY n DESC, cha NULLS FIRST, cur NULLS FIRST, sloc NULLS FIRST, sty NULLS FIRST, cic NULLS FIRST
       )::INT AS place,
       cha, cur, sloc, sty, cic, n AS row_count, n / sum(n) OVER (PARTITION BY outlet_id) AS share
FROM (SELECT outlet_id, cha, cur, sloc, sty, cic, count(*) AS n FROM transactions GROUP BY ALL)
QUALIFY place <= 5"""

DAILY_TOP_OUTLETS = f"""
SELECT utc_day, cur, row_number() OVER (PARTITION BY utc_day, cur ORDER BY n DESC, outlet_id)::INT AS place,
       outlet_id, n AS row_count, n / sum(n) OVER (PARTITION BY utc_day, cur) AS share
FROM (
    SELECT {TS_DAY} AS utc_day, cur, outlet_id, count(*) AS n
    FROM transactions WHERE ts IS NOT NULL AND outlet_id IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10"""

CORRIDORS = """
SELECT outlet_id, sloc, cic, n AS row_count, sloc != cic AS cross_border,
       n / sum(n) OVER (PARTITION BY outlet_id, sloc) AS location_share,
       sum(if(sloc != cic, n, 0)) OVER outlet / sum(n) OVER outlet AS outlet_cross_border_share
FROM (SELECT outlet_id, sloc, cic, count(*) AS n FROM transactions WHERE sloc || cic IS NOT NULL GROUP BY ALL)
WINDOW outlet AS (PARTITION BY outlet_id)"""

RETURNING_SHARES = f"""
WITH weeks AS (
    SELECT outlet_id, cha, {TS_WEEK} AS week_start,
           count(*) FILTER (sty = 'NEW') AS new_count, count(*) FILTER (sty = 'RETURNING') AS returning_count,
           avg((sty = 'RETURNING')::INT) AS returning_share
    FROM transactions WHERE ts IS NOT NULL AND sty IN ('NEW', 'RETURNING') GROUP BY ALL
)
SELECT this.*, prior.returning_share AS previous_share
FROM weeks this LEFT JOIN weeks prior
  ON prior.week_start = this.week_start - 7
 AND prior.outlet_id IS NOT DISTINCT FROM this.outlet_id AND prior.cha IS NOT DISTINCT FROM this.cha"""

WEEKLY_DRIFT = f"""
WITH weeks AS (
    SELECT outlet_id, facet, {TS_WEEK} AS week_start, count(*) AS n, histogram(name) AS counts
    FROM {facet_rows("transactions")} WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT this.outlet_id, this.facet, this.week_start, this.n AS row_count, prior.n AS previous_count,
       list_sum([
           abs(coalesce(this.counts[code], 0) / this.n - coalesce(prior.counts[code], 0) / prior.n)
           FOR code IN list_distinct(map_keys(this.counts) || map_keys(prior.counts))
       ]) / 2 AS drift,
       len([code FOR code IN map_keys(this.counts) IF NOT map_contains(prior.counts, code)]) AS new_values
FROM weeks this JOIN weeks prior
  ON prior.week_start = this.week_start - 7
 AND prior.facet = this.facet AND prior.outlet_id IS NOT DISTINCT FROM this.outlet_id"""

VOLUME_SERIES = f"""
WITH counts AS {_HALF_HOUR_COUNTS},
slots AS (
    SELECT outlet_id, midnight, unnest(range(midnight, midnight + {DAY}, {HALF_HOUR})) AS w
    FROM (SELECT DISTINCT outlet_id, {floor_to("w", DAY)} AS midnight FROM counts)
),
filled AS (
    SELECT slots.*, coalesce(n, 0) AS n
    FROM slots LEFT JOIN counts ON counts.w = slots.w AND counts.outlet_id IS NOT DISTINCT FROM slots.outlet_id
)
SELECT outlet_id, make_timestamp(w) AS window_start, n AS row_count,
       (sum(n) OVER (PARTITION BY outlet_id, midnight ORDER BY w))::BIGINT AS day_to_date,
       (sum(n) OVER (PARTITION BY outlet_id ORDER BY w RANGE 47 * {HALF_HOUR} PRECEDING))::BIGINT AS trailing_day
FROM filled"""

WEEKLY_PROFILE = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY outlet_id, cha) AS share
FROM (
    SELECT outlet_id, cha, isodow({utc("ts")})::INT AS iso_weekday, hour({utc("ts")})::INT AS utc_hour,
           count(*) AS row_count, count(DISTINCT {TS_DAY}) AS active_days
    FROM transactions WHERE ts IS NOT NULL GROUP BY ALL
)"""

LOAD_PERCENTILES = f"""
SELECT outlet_id, active_windows,
       loads[(50 * active_windows + 99) // 100] AS p50,
       loads[(95 * active_windows + 99) // 100] AS p95,
       loads[(99 * active_windows + 99) // 100] AS p99,
       loads[-1] AS peak, peak_start
FROM (
    SELECT outlet_id, count(*) AS active_windows, list(n ORDER BY n) AS loads,
           make_timestamp(first(w ORDER BY n DESC, w)) AS peak_start
    FROM {_HALF_HOUR_COUNTS} GROUP BY outlet_id
)"""

SPIKES = f"""
SELECT outlet_id, make_timestamp(w) AS window_start, n AS row_count,
       total / 336 AS baseline_mean, sqrt(336 * squares - total * total) / 336 AS baseline_sd
FROM (
    SELECT *, sum(n) OVER baseline AS total, sum(n * n) OVER baseline AS squares
    FROM {_HALF_HOUR_COUNTS} WHERE outlet_id IS NOT NULL
    WINDOW baseline AS (PARTITION BY outlet_id ORDER BY w RANGE BETWEEN 7 * {DAY} PRECEDING AND 1 PRECEDING)
)
WHERE n >= 10 AND 336 * n > total
  AND (336 * n - total) * (336 * n - total) > 16 * (336 * squares - total * total)"""
