"""Combination summaries: a labelled count for each observed combination of the five dimensions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.instants import utc_week
from tillroll.functions.items import count_item, aggregate_lists, collect_sorted_list
from tillroll.functions.labels import combination_label
from tillroll.functions.tasks import repartition_for_expansion, estimate_partition_count
from tillroll.operators.windows import summary_header
from tillroll.schema import DIMENSIONS

# A count-only task can process this many times as much input as a task that expands rows.
_COUNTING_SHARE = 4


def count_combinations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `row_count` grouped by `keys` and all dimensions. Null is a distinct value, not a subtotal."""
    return df.groupBy(*keys, *DIMENSIONS).agg(F.count("*").alias("row_count"))


def count_period_combinations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count combinations for keys that include a time period, where cardinality grows with input size.

    A plain aggregation holds all groups in the session's fixed number of shuffle partitions, so large inputs
    are repartitioned according to their size. The source partition ID is used as a salt and the partial
    counts are then summed, which avoids shuffling all rows of a hot key to a single task.
    """
    num_partitions = estimate_partition_count(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if num_partitions <= parallelism:
        return count_combinations(df, keys)
    salted_df = df.select(*keys, *DIMENSIONS, F.spark_partition_id().alias("origin"))
    repartitioned_df = salted_df.repartition(
        max(num_partitions // _COUNTING_SHARE, parallelism), *keys, "origin"
    )
    partial_counts_df = count_combinations(
        repartitioned_df, [*keys, "origin"]
    ).repartition(num_partitions, *keys)
    return partial_counts_df.groupBy(*keys, *DIMENSIONS).agg(
        F.sum("row_count").alias("row_count")
    )


def nest_combinations(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and collect the labelled combination counts into a sorted `filters` array."""
    items_df = counts_df.select(
        *keys, count_item(combination_label(), F.col("row_count")).alias("item")
    )
    return aggregate_lists(
        repartition_for_expansion(items_df, keys),
        keys,
        collect_sorted_list(F.col("item")).alias("filters"),
    )


def summarise_combinations(windowed_df: DataFrame, length: timedelta) -> DataFrame:
    """Return one combination summary for each window and outlet present in the input."""
    keys = ["window_start", "outlet_id"]
    nested_df = nest_combinations(count_period_combinations(windowed_df, keys), keys)
    return nested_df.select(*summary_header(length), "filters")


def weekly_subtotals(transactions: DataFrame) -> DataFrame:
    """Return weekly counts per outlet for all 32 grouping sets of the dimensions, labelled in `grouped_by`.

    The weekly combination counts are shuffled by outlet and week before being exploded into grouping sets.
    A `cube` would lose that partitioning and shuffle all 32 copies.
    """
    keys = ["outlet_id", "week_start"]
    with_week_df = transactions.filter("ts IS NOT NULL").withColumn(
        "week_start", utc_week("ts")
    )
    in_subset = {
        dim: F.bit_get("subset", F.lit(bit_index)) == 1
        for bit_index, dim in enumerate(DIMENSIONS)
    }
    grouped_by = F.concat_ws(",", *(F.when(in_subset[dim], dim) for dim in DIMENSIONS))
    return (
        repartition_for_expansion(count_period_combinations(with_week_df, keys), keys)
        .withColumn(
            "subset", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1)))
        )
        .groupBy(
            *keys,
            "subset",
            *(F.when(in_subset[dim], F.col(dim)).alias(dim) for dim in DIMENSIONS)
        )
        .agg(F.sum("row_count").alias("row_count"))
        .select(*keys, grouped_by.alias("grouped_by"), *DIMENSIONS, "row_count")
    )
