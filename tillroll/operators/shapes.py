"""A common interface for the two summary shapes, so that every job can produce either."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll.operators.combinations import summarise_combinations
from tillroll.operators.facets import summarise_facets, summarise_split_facets
from tillroll.operators.windows import HALF_HOURS, WindowGrid
from tillroll.schema import COMBINATION_SUMMARY, FACET_SUMMARY, TRANSACTION
from tillroll.sources.tables import conform_to_schema


@dataclass(frozen=True)
class SummaryShape:
    """A summary type. `summarise` builds it from rows with a `window_start`, given the window length."""

    name: str
    schema: StructType
    summarise: Callable[[DataFrame, timedelta], DataFrame]

    def rollup(
        self, transactions: DataFrame, grid: WindowGrid = HALF_HOURS
    ) -> DataFrame:
        """Summarise all transactions that have a timestamp. Missing columns are treated as null."""
        return self.summarise(
            grid.assign(conform_to_schema(transactions, TRANSACTION)), grid.length
        )


FACET = SummaryShape("facet", FACET_SUMMARY, summarise_facets)
COMBINATION = SummaryShape("combination", COMBINATION_SUMMARY, summarise_combinations)
SHAPES = {shape.name: shape for shape in (FACET, COMBINATION)}

# Replaces FACET for consumers that expect entries to be split as they are in the archive.
SPLIT_FACET = SummaryShape("facet", FACET_SUMMARY, summarise_split_facets)
