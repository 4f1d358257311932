"""Data quality checks for the validity and completeness of stored transactions."""

from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.functions.instants import timestamp_literal, utc_day
from tillroll.functions.joins import salted_lookup_join
from tillroll.schema import DIMENSIONS, FACETS, STRING, build_schema
from tillroll.sources.scratch import materialise

PROBLEMS_TYPE = ArrayType(build_schema(field=STRING, problem=STRING, bad_value=STRING))

# Up to this many allowed codes are inlined in the query plan; longer lists are joined.
MAX_INLINE_CODES = 2_000


def split_valid_invalid(
    transactions: DataFrame,
    codes: DataFrame,
    now: datetime,
    max_inline_codes: int = MAX_INLINE_CODES,
) -> tuple[DataFrame, DataFrame]:
    """Split transactions into valid and invalid rows, listing each invalid row's errors in `problems`.

    The errors are 'missing' (null timestamp or outlet), 'future' (timestamp after `now`) and
    'unknown_code' (a non-null dimension value that is not listed in `codes` by `dim` and `code`).
    """
    checks = [
        _ValidationCheck(F.isnull("ts"), "ts", "missing"),
        _ValidationCheck(
            F.isnotnull("ts") & (F.col("ts") > timestamp_literal(now)), "ts", "future"
        ),
        _ValidationCheck(F.isnull("outlet_id"), "outlet_id", "missing"),
        *(
            _ValidationCheck(
                F.isnotnull(dim) & ~F.col(f"{dim}_known"), dim, "unknown_code"
            )
            for dim in DIMENSIONS
        ),
    ]
    flagged = _mark_known_codes(transactions, codes, max_inline_codes)
    is_invalid = reduce(or_, (check.fails for check in checks))
    problems = F.array_compact(F.array(*(check.finding() for check in checks))).cast(
        PROBLEMS_TYPE
    )
    return (
        flagged.filter(~is_invalid).select(*transactions.columns),
        flagged.filter(is_invalid).select(
            *transactions.columns, problems.alias("problems")
        ),
    )


class _ValidationCheck(NamedTuple):
    fails: Column
    field: str
    problem: str

    def finding(self) -> Column:
        bad_value = (
            F.col(self.field) if self.field in DIMENSIONS else F.lit(None).cast(STRING)
        )
        return F.when(
            self.fails,
            F.struct(
                F.lit(self.field), F.lit(self.problem), bad_value.alias("bad_value")
            ),
        )


def _mark_known_codes(
    transactions: DataFrame, codes: DataFrame, max_inline_codes: int
) -> DataFrame:
    code_rows = codes.select("dim", "code").take(max_inline_codes + 1)
    if len(code_rows) <= max_inline_codes:
        allowed = {
            dim: [row.code for row in code_rows if row.dim == dim] for dim in DIMENSIONS
        }
        return transactions.withColumns(
            {f"{dim}_known": F.col(dim).isin(allowed[dim]) for dim in DIMENSIONS}
        )
    for dim in DIMENSIONS:
        lookup = codes.filter(F.col("dim") == dim).select(
            F.col("code").alias(dim), F.lit(True).alias(f"{dim}_known")
        )
        flagged = salted_lookup_join(
            materialise(transactions), lookup.distinct(), dim, "order_id"
        )
        transactions = flagged.fillna({f"{dim}_known": False})
    return transactions


def completeness_report(transactions: DataFrame) -> DataFrame:
    """Count the rows with each dimension, with all dimensions and with no facets, per outlet and UTC day."""
    return transactions.groupBy("outlet_id", utc_day("ts").alias("utc_day")).agg(
        F.count("*").alias("row_count"),
        *(F.count(dim).alias(f"with_{dim}") for dim in DIMENSIONS),
        F.count_if(
            F.expr(" AND ".join(f"{dim} IS NOT NULL" for dim in DIMENSIONS))
        ).alias("complete"),
        F.count_if(F.isnull(F.coalesce(*FACETS))).alias("without_facets"),
    )
