"""Reports on each outlet's shopper mix and how it changes over time.

Every report aggregates first, so its window functions process one row per code or week, not per transaction.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.instants import utc_week
from tillroll.functions.shoppers import is_cross_border, is_new, is_returning
from tillroll.operators.facets import count_facets


def compute_country_corridors(transactions: DataFrame) -> DataFrame:
    """Count (shopper location, card country) pairs per outlet and compute the outlet's cross-border share."""
    row_count = F.col("row_count")
    outlet_window = Window.partitionBy("outlet_id")
    cross_border_count = F.sum(F.when(F.col("cross_border"), row_count).otherwise(0))
    return (
        transactions.filter("sloc IS NOT NULL AND cic IS NOT NULL")
        .groupBy("outlet_id", "sloc", "cic")
        .agg(F.count("*").alias("row_count"), is_cross_border().alias("cross_border"))
        .repartition("outlet_id")
        .withColumn(
            "location_share",
            row_count / F.sum(row_count).over(Window.partitionBy("outlet_id", "sloc")),
        )
        .withColumn(
            "outlet_cross_border_share",
            cross_border_count.over(outlet_window)
            / F.sum(row_count).over(outlet_window),
        )
    )


def compute_returning_trend(transactions: DataFrame) -> DataFrame:
    """Compute the weekly share of returning shoppers per outlet and channel, with the previous week's share."""
    week_window = Window.partitionBy("outlet_id", "cha").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    return (
        transactions.filter(F.isnotnull("ts") & (is_new() | is_returning()))
        .groupBy("outlet_id", "cha", utc_week("ts").alias("week_start"))
        .agg(
            F.count_if(is_new()).alias("new_count"),
            F.count_if(is_returning()).alias("returning_count"),
        )
        .withColumn(
            "returning_share", F.expr("returning_count / (new_count + returning_count)")
        )
        .withColumn(
            "previous_share",
            F.when(is_consecutive_week, F.lag("returning_share").over(week_window)),
        )
    )


def compute_weekly_drift(transactions: DataFrame) -> DataFrame:
    """Compute the week-over-week drift of each outlet's facet histograms as total variation distance.

    Each weekly count is emitted twice, as this week's value and as next week's baseline, which aligns
    consecutive weeks without a self-join.
    """
    with_week = transactions.filter("ts IS NOT NULL").withColumn("week", utc_week("ts"))
    histogram_keys = ["outlet_id", "facet", "week_start"]
    histogram_window = Window.partitionBy(*histogram_keys)
    stack_expr = "stack(2, week, row_count, 0L, date_add(week, 7), 0L, row_count) AS (week_start, now, before)"
    current, previous = F.col("now"), F.col("before")
    total = F.col("row_count").cast("double")
    previous_total = F.col("previous_count").cast("double")
    return (
        count_facets(with_week, ["outlet_id", "week"])
        .selectExpr("outlet_id", "facet", "name", stack_expr)
        .repartition(*histogram_keys)
        .groupBy(*histogram_keys, "name")
        .agg(F.sum(current).alias("now"), F.sum(previous).alias("before"))
        .withColumns(
            {
                "row_count": F.sum(current).over(histogram_window),
                "previous_count": F.sum(previous).over(histogram_window),
            }
        )
        .filter("row_count > 0 AND previous_count > 0")
        .groupBy(*histogram_keys, "row_count", "previous_count")
        .agg(
            (
                F.sum(F.abs(current * previous_total - previous * total))
                / (2 * total * previous_total)
            ).alias("drift"),
            F.count_if(previous == 0).alias("new_values"),
        )
    )
