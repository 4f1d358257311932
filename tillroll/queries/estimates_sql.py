"""DuckDB reference SQL for the queries in `estimates` that have an exact result."""

from tillroll.queries.common_sql import FACET_ITEMS


def _apply_iterations(query: str, expressions: list[str], column: str) -> str:
    """Wrap `query` in nested SELECTs that replace `column` with each expression in order."""
    for expression in expressions:
        query = f"SELECT * REPLACE ({expression} AS {column}) FROM ({query})"
    return query


_OBSERVED_CELLS = """
    WITH counts AS (SELECT outlet_id, sloc, cic, count(*) AS n FROM transactions GROUP BY ALL)
    SELECT cell.outlet_id, cell.sloc, cell.cic, cell.n AS observed, cell.n::DOUBLE AS estimated,
           coalesce(no_card.n, 0) AS only_sloc, coalesce(no_location.n, 0) AS only_cic
    FROM (FROM counts WHERE outlet_id || sloc || cic IS NOT NULL) cell
    LEFT JOIN (FROM counts WHERE cic IS NULL) no_card ON (no_card.outlet_id, no_card.sloc) = (cell.outlet_id, cell.sloc)
    LEFT JOIN (FROM counts WHERE sloc IS NULL) no_location
      ON (no_location.outlet_id, no_location.cic) = (cell.outlet_id, cell.cic)"""

_ALLOCATION_STEP = """observed
    + only_sloc * estimated / sum(estimated) OVER (PARTITION BY outlet_id, sloc)
    + only_cic * estimated / sum(estimated) OVER (PARTITION BY outlet_id, cic)"""

ALLOCATED_CELLS = f"""
SELECT outlet_id, sloc, cic, observed, estimated FROM ({_apply_iterations(_OBSERVED_CELLS, [_ALLOCATION_STEP] * 10, "estimated")})"""

_SEEDED_CELLS = f"""
    WITH targets AS (
        SELECT outlet_id, facet, name, sum(n) / sum(sum(n)) OVER (PARTITION BY outlet_id, facet) AS target
        FROM {FACET_ITEMS} GROUP BY outlet_id, facet, name
    )
    SELECT outlet_id, place.name AS sloc, card.name AS cic, place.target AS sloc_target, card.target AS cic_target,
           (SELECT 1 + count(*) FROM transactions t WHERE t.sloc = place.name AND t.cic = card.name)::DOUBLE AS share
    FROM (FROM targets WHERE facet = 'sloc') place JOIN (FROM targets WHERE facet = 'cic') card USING (outlet_id)"""

_SCALING_STEPS = [
    "share * sloc_target / sum(share) OVER (PARTITION BY outlet_id, sloc)",
    "share * cic_target / sum(share) OVER (PARTITION BY outlet_id, cic)",
]

FITTED_PAIR_SHARES = f"SELECT outlet_id, sloc, cic, share FROM ({_apply_iterations(_SEEDED_CELLS, _SCALING_STEPS * 10, 'share')})"
