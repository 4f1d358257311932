"""DuckDB reference SQL for the queries in `documents`."""

from tillroll.queries.common_sql import (
    NOW,
    TS_DAY,
    combination_summaries,
    facet_summaries,
    with_half_hour_window,
    utc,
)

_PARSED_LINES = """(
    SELECT line_id, export_name,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM transaction_docs
)"""

DECODED_LINES = rf"""
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(
                  doc ->> '_ts', '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
              ) THEN make_timestamp(epoch_us(try_cast(doc ->> '_ts' AS TIMESTAMPTZ))) END AS instant
    FROM {_PARSED_LINES}
),
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc, '_id') IS DISTINCT FROM 'VARCHAR' THEN 'bad_id'
        WHEN json_type(doc, '_ts') != 'NULL' AND instant IS NULL THEN 'bad_ts'
        WHEN len([
            kind FOR kind IN json_type(doc, ['or', 'cur', 'cha', 'sloc', 'cic', 'sty'])
            IF kind NOT IN ('VARCHAR', 'NULL')
        ]) > 0 THEN 'bad_field'
        ELSE 'ok'
    END AS status
    FROM timed
)
SELECT line_id, status, doc ->> '_id' AS order_id, instant AS ts, doc ->> 'or' AS outlet_id, doc ->> 'cur' AS cur,
       doc ->> 'cha' AS cha, doc ->> 'sloc' AS sloc, doc ->> 'cic' AS cic, doc ->> 'sty' AS sty
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM checked WHERE status != 'ok'"""

EXPORTED_ORDERS = f"""
SELECT decoded.* EXCLUDE (line_id, status) FROM ({DECODED_LINES}) AS decoded JOIN transaction_docs USING (line_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_name, line_id) = 1"""

_DEDUPLICATED_ORDERS = with_half_hour_window(f"""(
    SELECT * FROM ({DECODED_LINES}) WHERE status = 'ok' QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id)
)""")

EXPORTED_FACET_SUMMARIES = facet_summaries(_DEDUPLICATED_ORDERS)

EXPORTED_COMBINATION_SUMMARIES = combination_summaries(_DEDUPLICATED_ORDERS)

SCHEMA_PROFILE = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY export_name) AS export_documents FROM {_PARSED_LINES} WHERE doc IS NOT NULL
),
counts AS (
    SELECT export_name, member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(member.type)
                ELSE 'number' END AS json_type,
           count(*) AS documents, export_documents
    FROM objects, json_each(doc) AS member
    GROUP BY ALL
)
SELECT *, count(DISTINCT nullif(json_type, 'null')) OVER (PARTITION BY field) > 1 AS conflicting FROM counts"""

VALIDATION_ERRORS = f"""
SELECT order_id, dim AS field, 'unknown_code' AS problem, code AS bad_value
FROM (FROM transactions UNPIVOT (code FOR dim IN (cha, cur, sloc, sty, cic)))
ANTI JOIN dimension_codes USING (dim, code)
UNION ALL SELECT order_id, 'ts', 'missing', NULL FROM transactions WHERE ts IS NULL
UNION ALL SELECT order_id, 'ts', 'future', NULL FROM transactions WHERE epoch_us(ts) > {NOW}
UNION ALL SELECT order_id, 'outlet_id', 'missing', NULL FROM transactions WHERE outlet_id IS NULL"""

DAILY_COMPLETENESS = f"""
SELECT outlet_id, {TS_DAY} AS utc_day, count(*) AS row_count,
       count(cha) AS with_cha, count(cur) AS with_cur, count(sloc) AS with_sloc,
       count(sty) AS with_sty, count(cic) AS with_cic,
       count(cha || cur || sloc || sty || cic) AS complete,
       count(*) - count(coalesce(sloc, cic, sty)) AS without_facets
FROM transactions
GROUP BY ALL"""


def _trim_whitespace(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def _normalised_equals(left: str, right: str) -> str:
    case_mapping = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    return " = ".join(
        f"translate({_trim_whitespace(expr)}, {case_mapping})" for expr in (left, right)
    )


def _code_lookup(dim: str) -> str:
    return f"""(
        SELECT first(code ORDER BY code != {dim}, code) FROM dimension_codes
        WHERE dim = '{dim}' AND {_normalised_equals("code", dim)}
    ) AS new_{dim}"""


_CODED_DIMENSIONS = ("cur", "cha", "sloc", "cic", "sty")

STANDARDISED_TRANSACTIONS = f"""
WITH spellings AS (SELECT {_trim_whitespace("outlet_id")} AS spelling, count(*) AS n FROM transactions GROUP BY ALL),
matched AS (
    SELECT *, {", ".join(map(_code_lookup, _CODED_DIMENSIONS))}, (
        SELECT first(spelling ORDER BY n DESC, spelling) FROM spellings WHERE {_normalised_equals("spelling", "outlet_id")}
    ) AS new_outlet_id
    FROM transactions
)
SELECT order_id, {utc("ts")} AS ts,
       {", ".join(f"coalesce(new_{name}, {name}) AS {name}" for name in ("outlet_id", *_CODED_DIMENSIONS))},
       {" + ".join(f"if(new_{name} != matched.{name}, 1, 0)" for name in ("outlet_id", *_CODED_DIMENSIONS))} AS changed,
       {" + ".join(f"if(matched.{dim} IS NOT NULL AND new_{dim} IS NULL, 1, 0)" for dim in _CODED_DIMENSIONS)} AS unresolved
FROM matched"""
