"""DuckDB reference SQL for the queries in `rollups`."""

from tillroll.queries.common_sql import (
    HALF_HOUR,
    TS_WEEK,
    combination_summaries,
    facet_rows,
    facet_summaries,
    with_half_hour_window,
    utc,
)

_WINDOWED = with_half_hour_window("transactions")


def full_outer_join_histograms_sql(windowed_sql: str) -> str:
    """Build SQL that full outer joins the three histograms on window `w`, outlet, currency and channel."""
    return f"""
WITH lists AS (
    SELECT w, outlet_id, cur, cha, facet, list({{'name': name, 'count': n}} ORDER BY name) AS items
    FROM (SELECT w, outlet_id, cur, cha, facet, name, count(*) AS n FROM {facet_rows(f"({windowed_sql})")} GROUP BY ALL)
    GROUP BY ALL
)
SELECT w, outlet_id, cur, cha,
       locations.items AS shopperLocations, cards.items AS cardIssuingCountries, kinds.items AS shopperTypes
FROM (FROM lists WHERE facet = 'sloc') locations
FULL JOIN (FROM lists WHERE facet = 'cic') cards USING (w, outlet_id, cur, cha)
FULL JOIN (FROM lists WHERE facet = 'sty') kinds USING (w, outlet_id, cur, cha)"""


FACET_SUMMARIES = facet_summaries(_WINDOWED)

COMBINATION_SUMMARIES = combination_summaries(_WINDOWED)

BOUNDARY_DIFFERENCES = f"""
WITH counts AS (
    SELECT w, outlet_id, count(*) AS n, count(*) FILTER (epoch_us(ts) = w) AS on_start FROM ({_WINDOWED}) GROUP BY ALL
)
SELECT make_timestamp(later.w - {HALF_HOUR}) AS window_start, later.outlet_id,
       coalesce(own.n, 0) AS half_open_count, coalesce(own.n, 0) + later.on_start AS inclusive_count
FROM counts later
LEFT JOIN counts own ON own.w = later.w - {HALF_HOUR} AND own.outlet_id IS NOT DISTINCT FROM later.outlet_id
WHERE later.on_start > 0"""

MERGED_HISTOGRAMS = f"""
SELECT make_timestamp(w) AS window_start, outlet_id AS outletId, cur AS currency, cha AS channel,
       shopperLocations, cardIssuingCountries, shopperTypes
FROM ({full_outer_join_histograms_sql(_WINDOWED)})"""

FACET_COUNTS_BY_GRAIN = f"""
SELECT grain,
       CASE grain
           WHEN 'half_hour' THEN make_timestamp(w)
           WHEN 'day' THEN date_trunc('day', {utc("ts")})
           WHEN 'week' THEN date_trunc('week', {utc("ts")})
           ELSE date_trunc('month', {utc("ts")})
       END AS period_start,
       outlet_id, cur, cha, facet, name, count(*) AS row_count
FROM (SELECT *, unnest(['half_hour', 'day', 'week', 'month']) AS grain FROM {facet_rows(f"({_WINDOWED})")})
GROUP BY ALL"""

WEEKLY_SUBTOTALS = f"""
SELECT outlet_id, week_start,
       concat_ws(
           ',', if(grouping(cha) = 0, 'cha', NULL), if(grouping(cur) = 0, 'cur', NULL),
           if(grouping(sloc) = 0, 'sloc', NULL), if(grouping(sty) = 0, 'sty', NULL),
           if(grouping(cic) = 0, 'cic', NULL)
       ) AS grouped_by,
       cha, cur, sloc, sty, cic, count(*) AS row_count
FROM (SELECT *, {TS_WEEK} AS week_start FROM transactions WHERE ts IS NOT NULL)
GROUP BY outlet_id, week_start, CUBE (cha, cur, sloc, sty, cic)"""
