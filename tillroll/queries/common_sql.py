"""Shared DuckDB fragments for the reference SQL.

The reference SQL defines each query's expected result, favouring clarity over scalability. Timestamps are
handled as epoch microseconds so that results do not depend on the connection's time zone.
"""

HALF_HOUR = "1800000000::BIGINT"
HOUR = "3600000000"
DAY = "86400000000"
NOW = "epoch_us(TIMESTAMP '2024-04-11 12:40:00.250')"


def utc(column: str) -> str:
    """Build an expression that converts a timestamp or ISO 8601 string to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us(({column})::TIMESTAMPTZ))"


def floor_to(micros: str, period: str) -> str:
    """Build an expression that rounds `micros` down to a multiple of `period`."""
    return f"(({micros}) - (({micros}) % {period} + {period}) % {period})"


def iso(micros: str) -> str:
    """Build an expression that formats epoch microseconds as the ISO 8601 string used in summaries."""
    formatted = f"strftime(make_timestamp({micros}), '%Y-%m-%dT%H:%M:%S.%f')"
    return f"regexp_replace({formatted}, '([.]000000|000)$', '') || 'Z'"


def histogram(facet: str) -> str:
    """Build an expression that aggregates (facet, name, n) rows into the histogram for `facet`."""
    return (
        f"list({{'name': name, 'count': n}} ORDER BY name) FILTER (facet = '{facet}')"
    )


def facet_rows(table: str) -> str:
    """Build a subquery that unpivots `table` into one (facet, name) row per non-null facet value."""
    return f"(SELECT * FROM {table} UNPIVOT (name FOR facet IN (sloc, cic, sty)))"


TS_HALF_HOUR = floor_to("epoch_us(ts)", HALF_HOUR)
TS_DAY = f"{utc('ts')}::DATE"
TS_WEEK = f"date_trunc('week', {utc('ts')})::DATE"

TRANSACTION_COLUMNS = (
    f"order_id, {utc('ts')} AS ts, outlet_id, cur, cha, sloc, cic, sty"
)
EVENT_COLUMNS = f"event_id, {utc('arrived_at')} AS arrived_at, {TRANSACTION_COLUMNS}"

LABEL = "concat_ws(',', 'cha:' || cha, 'cur:' || cur, 'sloc:' || sloc, 'sty:' || sty, 'cic:' || cic)"

HISTOGRAMS = f"""
    {histogram("sloc")} AS shopperLocations,
    {histogram("cic")} AS cardIssuingCountries,
    {histogram("sty")} AS shopperTypes"""

CHANNEL_ENTRY = """{
    'currency': cur, 'channel': cha, 'shopperLocations': shopperLocations,
    'cardIssuingCountries': cardIssuingCountries, 'shopperTypes': shopperTypes}"""


def summary_header(window_length: str = HALF_HOUR) -> str:
    """Build the outlet and time range columns of a summary for the window starting at `w`."""
    return f"outlet_id AS outletId, {iso('w')} AS startTime, {iso(f'w + {window_length}')} AS endTime"


def nested_facets(items_query: str, window_length: str = HALF_HOUR) -> str:
    """Build facet summary SQL from a query returning (w, outlet_id, cur, cha, facet, name, n)."""
    return f"""
SELECT {summary_header(window_length)},
       to_json(list({CHANNEL_ENTRY} ORDER BY cha NULLS FIRST))::VARCHAR AS paymentTransactions
FROM (
    SELECT w, outlet_id, cur, cha, {HISTOGRAMS}
    FROM (SELECT w, outlet_id, cur, cha, facet, name, sum(n)::BIGINT AS n FROM ({items_query}) GROUP BY ALL)
    GROUP BY w, outlet_id, cur, cha
)
GROUP BY w, outlet_id, cur"""


def facet_summaries(windowed_query: str) -> str:
    """Build facet summary SQL from a query returning transactions with their window start `w`."""
    return nested_facets(f"SELECT *, 1 AS n FROM {facet_rows(f'({windowed_query})')}")


def combination_summaries(windowed_query: str) -> str:
    """Build combination summary SQL from a query returning transactions with their window start `w`."""
    return f"""
SELECT {summary_header()}, list({{'name': name, 'count': n}} ORDER BY name, n) AS filters
FROM (
    SELECT w, outlet_id, {LABEL} AS name, count(*) AS n
    FROM ({windowed_query})
    GROUP BY w, outlet_id, cha, cur, sloc, sty, cic
)
GROUP BY w, outlet_id"""


def with_half_hour_window(table: str) -> str:
    """Build a query that adds the half-hour window start `w`, dropping rows with a null timestamp."""
    return f"SELECT *, {TS_HALF_HOUR} AS w FROM {table} WHERE ts IS NOT NULL"


def finished_windows(start: str) -> str:
    """Build a subquery listing the start `w` of each window from `start` that ends before `NOW`."""
    return f"(SELECT unnest(range({start}, {NOW} - {HALF_HOUR}, {HALF_HOUR})) AS w)"


def in_finished_windows(start: str, table: str = "transactions") -> str:
    """Build a query that joins transactions to the finished windows from `start`, with both bounds inclusive."""
    return f"SELECT * FROM {finished_windows(start)} JOIN {table} ON epoch_us(ts) BETWEEN w AND w + {HALF_HOUR}"


DEFAULT_START = f"({floor_to(NOW, HOUR)} - {HOUR})"
CHECKPOINT = (
    f"coalesce((SELECT epoch_us(max(end_time)) FROM job_details), {DEFAULT_START})"
)

FIRST_EVENTS = """(
    SELECT * FROM order_events WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, event_id) = 1
)"""

LAST_EVENTS = """(
    SELECT * FROM order_events WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, event_id DESC) = 1
)"""

FACET_DOCUMENTS = """(
    SELECT * FROM summary_archive WHERE payment_transactions IS NOT NULL
    QUALIFY summary_id = max(summary_id) OVER (
        PARTITION BY outlet_id, start_time, payment_transactions[1].currency
    )
)"""

COMBINATION_DOCUMENTS = """(
    SELECT * FROM summary_archive WHERE filters IS NOT NULL
    QUALIFY summary_id = max(summary_id) OVER (PARTITION BY outlet_id, start_time)
)"""

FACET_ITEMS = f"""(
    WITH entries AS (SELECT *, unnest(payment_transactions) AS entry FROM {FACET_DOCUMENTS})
    SELECT outlet_id, start_time, end_time, entry.currency AS cur, entry.channel AS cha,
           facet, item.name AS name, item.count AS n
    FROM (
        SELECT *, 'sloc' AS facet, unnest(entry.shopperLocations) AS item FROM entries
        UNION ALL SELECT *, 'cic', unnest(entry.cardIssuingCountries) FROM entries
        UNION ALL SELECT *, 'sty', unnest(entry.shopperTypes) FROM entries
    )
)"""


def combination_items(documents: str) -> str:
    """Build a subquery that unnests each document's `filters` into `item_no`, `label`, `n` and parsed dimensions."""
    dimensions = ", ".join(
        f"[piece[{len(dim) + 2}:] FOR piece IN string_split(item.name, ',') IF piece ^@ '{dim}:'][1] AS {dim}"
        for dim in ("cha", "cur", "sloc", "sty", "cic")
    )
    return f"""(
    SELECT summary_id, outlet_id, start_time, end_time, item_no, item.name AS label, item.count AS n, {dimensions}
    FROM (SELECT *, unnest(filters) AS item, generate_subscripts(filters, 1)::INT AS item_no FROM {documents})
)"""
