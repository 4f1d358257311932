"""Approximate reports built on mergeable sketches, whose size is bounded regardless of the input row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillroll.functions.instants import week_start_date, utc_day
from tillroll.operators.facets import explode_facets
from tillroll.schema import DATE, DIMENSIONS, LONG, STRING, build_schema

ORDER_SKETCH_SCHEMA = build_schema(
    outlet_id=STRING, arrival_day=DATE, deliveries=LONG, orders=BinaryType()
)

# 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.2 percent.
_HLL_LG_CONFIG_K = 13

# A KLL sketch of this size has a rank error under 0.1 percent, and is exact for inputs smaller than its size.
_QUANTILE_SKETCH_SIZE = 4096

# Partial sketches are pre-aggregated into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def _hll_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, which are valid values here. Hash first so that they are counted.
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_LG_CONFIG_K)


def estimate_active_outlets(transactions: DataFrame) -> DataFrame:
    """Estimate the distinct outlets per facet value by day, by week and overall, from daily sketches."""
    dated_df = transactions.filter(
        "ts IS NOT NULL AND outlet_id IS NOT NULL"
    ).withColumn("day", utc_day("ts"))
    return (
        explode_facets(dated_df, ["day", "outlet_id"])
        .groupBy("day", "facet", "name")
        .agg(F.count("*").alias("row_count"), _hll_sketch("outlet_id").alias("sketch"))
        .withColumns({"week": week_start_date("day"), "all": F.lit(None).cast("date")})
        .unpivot(
            ["facet", "name", "row_count", "sketch"],
            ["day", "week", "all"],
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "facet", "name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("outlets"),
        )
    )


def daily_order_sketches(events: DataFrame) -> DataFrame:
    """Return the delivery count and an HLL sketch of order ids per outlet and arrival day."""
    return (
        events.filter("order_id IS NOT NULL")
        .groupBy("outlet_id", utc_day("arrived_at").alias("arrival_day"))
        .agg(F.count("*").alias("deliveries"), _hll_sketch("order_id").alias("orders"))
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders per outlet and day, plus a per-outlet total with a null `arrival_day`."""
    return sketches.groupingSets(
        [["outlet_id", "arrival_day"], ["outlet_id"]], "outlet_id", "arrival_day"
    ).agg(
        F.sum("deliveries").alias("deliveries"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_count"),
    )


def estimate_delay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay between order and arrival, in microseconds, per day and channel."""
    percentiles = (50, 90, 99)
    delay = F.unix_micros("arrived_at") - F.unix_micros("ts")
    # Unlike `percentile_approx`, which uses doubles, this sketch does not lose precision on very large delays.
    sketch = F.kll_sketch_agg_bigint("delay", _QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([percentile / 100 for percentile in percentiles])
    )
    return (
        events.filter("ts IS NOT NULL")
        .select(
            "event_id",
            utc_day("arrived_at").alias("arrival_day"),
            "cha",
            delay.alias("delay"),
        )
        .distinct()
        .groupBy("arrival_day", "cha")
        .agg(
            F.count("*").alias("event_count"),
            *(
                quantiles[index].alias(f"p{percentile}_us")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("delay").alias("max_us"),
        )
    )


def estimate_frequent_combinations(
    transactions: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Find the outlet and dimension combinations that make up at least 1 / `support_denominator` of all rows.

    Only frequent-item sketches are shuffled, never the long tail of combinations. They overcount by
    less than half the threshold and never undercount, so no frequent combination is missed.
    """
    combination_schema = build_schema(
        outlet_id=STRING, **dict.fromkeys(DIMENSIONS, STRING)
    )
    max_tracked = F.lit(10 * support_denominator)
    sketch = F.call_function(
        "approx_top_k_accumulate",
        F.to_json(F.struct(*combination_schema.names)),
        max_tracked,
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * support_denominator)
    )
    return (
        transactions.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("row_count"))
        # Group by a constant: a global aggregate fails on empty input, because Spark cannot merge zero sketches.
        .groupBy(F.lit("everything"))
        .agg(merged_sketch.alias("sketch"), F.sum("row_count").alias("total_count"))
        .select(F.inline(top_items), "total_count")
        .filter(F.col("count") * support_denominator >= F.col("total_count"))
        .withColumn("item", F.from_json("item", combination_schema))
        .select("item.*", F.col("count").alias("estimated_count"), "total_count")
    )
