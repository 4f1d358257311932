"""DuckDB reference SQL for the queries in `archive`."""

from tillroll.queries.common_sql import (
    COMBINATION_DOCUMENTS,
    DAY,
    FACET_DOCUMENTS,
    FACET_ITEMS,
    HALF_HOUR,
    LABEL,
    TS_DAY,
    combination_items,
    facet_rows,
    floor_to,
    nested_facets,
    summary_header,
    utc,
)

_WINDOW_START = utc("start_time")
_COMBINATION_ITEMS = combination_items(COMBINATION_DOCUMENTS)
_DOCUMENTS_WITH_SHAPE = """(
    SELECT *, if(filters IS NULL, 'facet', 'combination') AS shape, payment_transactions[1].currency AS currency
    FROM summary_archive
    WHERE payment_transactions IS NOT NULL OR filters IS NOT NULL
)"""

DEDUPLICATED_DOCUMENTS = f"""
SELECT max(summary_id) AS summary_id, shape, outlet_id, start_time, currency, count(*) AS copies
FROM {_DOCUMENTS_WITH_SHAPE}
GROUP BY ALL"""

FLAT_FACETS = f"""
SELECT outlet_id, {_WINDOW_START} AS window_start, {utc("end_time")} AS window_end,
       cur AS currency, cha AS channel, facet, name, sum(n)::BIGINT AS row_count
FROM {FACET_ITEMS}
GROUP BY ALL"""

PARSED_LABELS = f"""
SELECT summary_id, item_no, outlet_id, {_WINDOW_START} AS window_start, cha, cur, sloc, sty, cic,
       n AS row_count, {LABEL} = label AS round_trips
FROM {combination_items("summary_archive")}"""

DAILY_FACET_SUMMARIES = nested_facets(
    f"SELECT *, epoch_us(date_trunc('day', {_WINDOW_START})) AS w FROM {FACET_ITEMS}",
    DAY,
)

WEEKLY_COMBINATION_SUMMARIES = f"""
SELECT {summary_header(f"7 * {DAY}")}, list({{'name': name, 'count': n}} ORDER BY name) AS filters
FROM (
    SELECT epoch_us(date_trunc('week', {_WINDOW_START})) AS w, outlet_id,
           if(label ^@ ',', label[2:], label) AS name, sum(n)::BIGINT AS n
    FROM {_COMBINATION_ITEMS}
    GROUP BY ALL
)
GROUP BY w, outlet_id"""

DERIVED_FACET_SUMMARIES = nested_facets(
    f"SELECT *, epoch_us({_WINDOW_START}) AS w FROM {facet_rows(_COMBINATION_ITEMS)}"
)

SHAPE_MISMATCHES = f"""
SELECT outlet_id, start_time, facet, sum(a)::BIGINT AS facet_total, sum(b)::BIGINT AS combination_total
FROM (
    SELECT outlet_id, start_time, facet, n AS a, NULL AS b FROM {FACET_ITEMS}
    UNION ALL SELECT outlet_id, start_time, facet, NULL, n FROM {facet_rows(_COMBINATION_ITEMS)}
    UNION ALL SELECT outlet_id, start_time, unnest(['sloc', 'cic', 'sty']), 0, NULL FROM {FACET_DOCUMENTS}
    UNION ALL SELECT outlet_id, start_time, unnest(['sloc', 'cic', 'sty']), NULL, 0 FROM {COMBINATION_DOCUMENTS}
)
GROUP BY ALL
HAVING coalesce(facet_total, 0) != coalesce(combination_total, 0)"""

COVERAGE_ISSUES = f"""
WITH windows AS (
    SELECT shape, {_WINDOW_START} AS starts, {utc("end_time")} AS ends, list_distinct(list(outlet_id)) AS outlets
    FROM {_DOCUMENTS_WITH_SHAPE}
    GROUP BY ALL
)
SELECT shape, lag(ends) OVER in_order AS earlier_end, starts AS later_start,
       if(later_start > earlier_end, 'gap', 'overlap') AS fault,
       len(list_intersect(outlets, lag(outlets) OVER in_order)) AS outlets_in_both
FROM windows
WINDOW in_order AS (PARTITION BY shape ORDER BY starts)
QUALIFY earlier_end != later_start"""

DAILY_HISTORY = f"""
SELECT *, (sum(row_count) OVER (PARTITION BY outlet_id ORDER BY utc_day))::BIGINT AS running_count
FROM (
    SELECT outlet_id, {_WINDOW_START}::DATE AS utc_day, 'archive' AS origin, sum(n)::BIGINT AS row_count
    FROM {_COMBINATION_ITEMS} WHERE utc_day < DATE '2024-03-01' GROUP BY ALL
    UNION ALL
    SELECT outlet_id, {TS_DAY} AS utc_day, 'live', count(*)
    FROM transactions WHERE utc_day >= DATE '2024-03-01' GROUP BY ALL
)"""

ALIGNED_COUNTS = f"""
WITH spans AS (
    SELECT *, epoch_us(start_time::TIMESTAMPTZ) AS a, epoch_us(end_time::TIMESTAMPTZ) AS b
    FROM summary_archive WHERE filters IS NOT NULL
),
cuts AS (SELECT DISTINCT outlet_id, unnest([a, b, {floor_to("b", HALF_HOUR)}]) AS cut FROM spans),
owned AS (
    SELECT pieces.outlet_id, {floor_to("cut", HALF_HOUR)} AS w, (next_cut - cut) / {HALF_HOUR} AS share,
           arg_max(filters, summary_id) AS filters
    FROM (SELECT *, lead(cut) OVER (PARTITION BY outlet_id ORDER BY cut) AS next_cut FROM cuts) AS pieces
    JOIN spans ON pieces.outlet_id IS NOT DISTINCT FROM spans.outlet_id AND a <= cut AND cut < b
    GROUP BY pieces.outlet_id, cut, next_cut
),
covered AS (SELECT *, sum(share) OVER (PARTITION BY outlet_id, w) AS coverage FROM owned)
SELECT outlet_id, make_timestamp(w) AS window_start, regexp_replace(item.name, '^,', '') AS name,
       sum(item.count * share) AS estimated_count, max(coverage) AS coverage
FROM (SELECT *, unnest(filters) AS item FROM covered)
GROUP BY ALL"""
