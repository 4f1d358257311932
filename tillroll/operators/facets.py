"""Facet summaries: histograms of shopper location, card country and shopper type per channel.

Rows are always counted before being collected into lists. Partial aggregation per input partition shrinks
a hot outlet before it is shuffled to one task, and list size is bounded by the number of codes.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.instants import (
    month_start_date,
    utc_midnight,
    week_start_date,
    utc_day,
)
from tillroll.functions.items import count_item, aggregate_lists, collect_sorted_list
from tillroll.functions.tasks import repartition_for_expansion, estimate_partition_count
from tillroll.operators.combinations import (
    count_combinations,
    count_period_combinations,
)
from tillroll.operators.windows import HALF_HOURS, summary_header
from tillroll.schema import FACETS

CHANNEL_KEYS = ("outlet_id", "cur", "cha")

# Counting at all grains uses this many times the partitions of half-hour counts alone.
_ALL_GRAINS_SHARE = 2


def explode_facets(
    df: DataFrame, id_cols: Sequence[str], facets: Sequence[str] = tuple(FACETS)
) -> DataFrame:
    """Explode each row into one (`facet`, `name`) row per non-null facet.

    Unlike `unpivot`, this preserves partitioning, so a subsequent aggregation may avoid a shuffle.
    """
    stack_args = ", ".join(f"'{facet}', {facet}" for facet in facets)
    return df.selectExpr(
        *id_cols, f"stack({len(facets)}, {stack_args}) AS (facet, name)"
    ).filter("name IS NOT NULL")


def count_facets(
    df: DataFrame,
    keys: Sequence[str],
    facets: Sequence[str] = tuple(FACETS),
    weight: str | None = None,
) -> DataFrame:
    """Compute `row_count` by `keys`, facet and name in one scan, summing the `weight` column if given."""
    exploded = explode_facets(df, [*keys, weight] if weight else keys, facets)
    total = F.sum(weight) if weight else F.count("*")
    return exploded.groupBy(*keys, "facet", "name").agg(total.alias("row_count"))


def histogram_columns(facets: Sequence[str] = tuple(FACETS)) -> list[Column]:
    """Return aggregate expressions that collect counts with a non-null name into one sorted list per facet."""
    item = F.when(F.isnotnull("name"), count_item(F.col("name"), F.col("row_count")))
    return [
        collect_sorted_list(F.when(F.col("facet") == facet, item)).alias(FACETS[facet])
        for facet in facets
    ]


def facet_histogram(df: DataFrame, keys: Sequence[str], facet: str) -> DataFrame:
    """Build the histogram of one facet, grouped by `keys`. Groups where the facet is always null are omitted."""
    return (
        count_facets(df, keys, [facet]).groupBy(*keys).agg(*histogram_columns([facet]))
    )


def merge_histograms(
    histograms: Sequence[DataFrame], keys: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Full outer join histogram tables on `keys`, using a union and a single aggregation.

    Without `null_safe`, null keys never match, so their histograms stay in separate rows.
    """
    keep_separate = F.lit(False) if null_safe else _has_null_key(keys)
    tagged = [
        df.withColumn("part", F.when(keep_separate, index))
        for index, df in enumerate(histograms)
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.drop(*keys, "part").columns
    ]
    return unioned.groupBy(*keys, "part").agg(*agg_exprs).drop("part")


def build_channel_histograms(windowed: DataFrame) -> DataFrame:
    """Build the three histograms per window, outlet, currency and channel, in separate rows if a key is null.

    Equivalent to `merge_histograms` without `null_safe`, but uses one scan instead of three.
    """
    keys = ["window_start", *CHANNEL_KEYS]
    counts = _window_counts(windowed).withColumn(
        "part", F.when(_has_null_key(keys), F.col("facet"))
    )
    return aggregate_lists(counts, [*keys, "part"], *histogram_columns()).drop("part")


def nest_channels(channel_histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect per-channel histograms into `paymentTransactions`, grouped by `keys` and currency."""
    entry = F.struct(
        F.col("cur").alias("currency"), F.col("cha").alias("channel"), *FACETS.values()
    )
    return aggregate_lists(
        channel_histograms,
        [*keys, "cur"],
        collect_sorted_list(entry).alias("paymentTransactions"),
    )


def nest_facets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build `paymentTransactions` from facet counts. No shuffle is needed if they are partitioned by `keys`."""
    return nest_channels(
        aggregate_lists(counts, [*keys, "cur", "cha"], *histogram_columns()), keys
    )


def summarise_facets(windowed: DataFrame, length: timedelta) -> DataFrame:
    """Build one facet summary per window, outlet and currency with at least one non-null facet value."""
    nested = nest_facets(_window_counts(windowed), ["window_start", "outlet_id"])
    return nested.select(*summary_header(length), "paymentTransactions")


def summarise_split_facets(windowed: DataFrame, length: timedelta) -> DataFrame:
    """Build facet summaries, with a separate entry per facet where the outlet, currency or channel is null."""
    nested = nest_channels(
        build_channel_histograms(windowed), ["window_start", "outlet_id"]
    )
    return nested.select(*summary_header(length), "paymentTransactions")


def window_totals(summaries: DataFrame) -> DataFrame:
    """Compute audit totals per window: the number of facet summaries and the sum of each facet's counts."""

    def sum_counts(histogram_field: str) -> Column:
        counts = F.flatten(F.array_compact(f"paymentTransactions.{histogram_field}"))[
            "count"
        ]
        return F.sum(
            F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)
        )

    return summaries.groupBy(F.to_timestamp("startTime").alias("window_start")).agg(
        F.count("*").alias("summaries"),
        sum_counts("shopperLocations").alias("location_total"),
        sum_counts("cardIssuingCountries").alias("card_total"),
        sum_counts("shopperTypes").alias("type_total"),
    )


def multi_grain_counts(transactions: DataFrame) -> DataFrame:
    """Compute flat facet counts per outlet, currency and channel at half-hour, day, week and month grain.

    Only combination counts are shuffled; facets, days and weeks are rolled up from them afterwards.
    Months do not align with weeks, so they are counted from the raw rows. A task therefore only needs one
    channel's week colocated, with at most one row per half hour and combination regardless of outlet volume.
    """

    def period_struct(grain: str, start: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))

    start = F.col("window_start")
    day = utc_day("window_start")
    is_month = F.col("is_month")
    half_hours_and_months = (
        HALF_HOURS.assign(transactions)
        .withColumn("is_month", F.explode(F.lit([False, True])))
        .withColumn(
            "window_start",
            F.when(is_month, utc_midnight(month_start_date(day))).otherwise(start),
        )
    )
    combinations = count_combinations(
        half_hours_and_months, ["is_month", "window_start", "outlet_id"]
    )
    partitioned = _partition_by_channel_week(
        combinations.withColumn("week", week_start_date(day))
    )
    finer_periods = F.array(
        period_struct("half_hour", start),
        period_struct("day", utc_midnight(day)),
        period_struct("week", utc_midnight("week")),
    )
    periods = partitioned.select(
        "*",
        F.inline(
            F.when(is_month, F.array(period_struct("month", start))).otherwise(
                finer_periods
            )
        ),
    )
    return count_facets(
        periods, ["grain", "period_start", *CHANNEL_KEYS, "week"], weight="row_count"
    ).drop("week")


def _partition_by_channel_week(counts: DataFrame) -> DataFrame:
    """Repartition by channel and week, scaling the partition count with the input size.

    Large inputs are also sorted within partitions. Each task's aggregates are then clustered by channel
    and compress much better in the downstream shuffle and output files.
    """
    keys = [*CHANNEL_KEYS, "week"]
    num_partitions = estimate_partition_count(counts)
    shuffle_partitions = int(
        counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = counts.repartition(
        max(_ALL_GRAINS_SHARE * num_partitions, shuffle_partitions), *keys
    )
    return (
        repartitioned.sortWithinPartitions(*keys, "window_start")
        if num_partitions >= shuffle_partitions
        else repartitioned
    )


def _window_counts(windowed: DataFrame) -> DataFrame:
    """Compute facet counts per window and channel, partitioned by window and outlet.

    Combinations are counted first, which takes one lookup per raw row instead of three. The facets
    are exploded only after the last shuffle.
    """
    summary_keys = ["window_start", "outlet_id"]
    combinations = repartition_for_expansion(
        count_period_combinations(windowed, summary_keys), summary_keys
    )
    return count_facets(
        combinations, ["window_start", *CHANNEL_KEYS], weight="row_count"
    )


def _has_null_key(keys: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnull, keys))
