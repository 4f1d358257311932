"""Helpers for the arrays of `{name, count}` structs used by both summary formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_item(name: Column, count: Column) -> Column:
    """Build a `{name, count}` struct."""
    return F.struct(name.alias("name"), count.alias("count"))


def collect_sorted_list(element: Column) -> Column:
    """Collect non-null elements in ascending order, returning null instead of an empty array."""
    elements = F.collect_list(element)
    return F.when(F.size(elements) > 0, F.sort_array(elements))


def aggregate_lists(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Group by `keys` and apply `agg_exprs`. Sorting first lets Spark finish each group before starting the next."""
    return df.sortWithinPartitions(*keys).groupBy(*keys).agg(*agg_exprs)


def to_compact_json(column: Column | str) -> Column:
    """Serialise a nested column to JSON, including null fields."""
    return F.to_json(column, {"ignoreNullFields": "false"})
