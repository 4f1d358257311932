"""Transaction volume reports per outlet over time.

Every report first counts rows per outlet and period. Window functions then run over one row per
period, so partition size is bounded by the time range, regardless of the outlet's volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.instants import (
    DAY,
    FIRST_MONDAY,
    HALF_HOUR,
    HOUR,
    WEEK,
    floor_div,
    period_number,
    period_start,
)

SLOTS_PER_DAY = DAY // HALF_HOUR
SLOTS_PER_WEEK = WEEK // HALF_HOUR


def slot_counts(transactions: DataFrame) -> DataFrame:
    """Return the `row_count` per outlet and `slot`, the half-hour index since the epoch."""
    slot = period_number("ts", HALF_HOUR).alias("slot")
    return (
        transactions.filter("ts IS NOT NULL")
        .groupBy("outlet_id", slot)
        .agg(F.count("*").alias("row_count"))
    )


def slot_start() -> Column:
    """Return the start timestamp of `slot` as `window_start`."""
    return period_start(F.col("slot"), HALF_HOUR).alias("window_start")


def active_days(counts: DataFrame) -> DataFrame:
    """Aggregate slot counts per outlet and `day` into a `total`, a `peak` and a map of slot to count."""
    return counts.groupBy(
        "outlet_id", floor_div(F.col("slot"), SLOTS_PER_DAY).alias("day")
    ).agg(
        F.sum("row_count").alias("total"),
        F.max("row_count").alias("peak"),
        F.map_from_entries(F.collect_list(F.struct("slot", "row_count"))).alias(
            "counts"
        ),
    )


def explode_day_slots(daily_df: DataFrame) -> DataFrame:
    """Explode each day into one row per slot, filling `row_count` with 0 for empty slots."""
    first_slot = F.col("day") * SLOTS_PER_DAY
    slots_df = daily_df.withColumn(
        "slot", F.explode(F.sequence(first_slot, first_slot + (SLOTS_PER_DAY - 1)))
    )
    return slots_df.withColumn(
        "row_count", F.zeroifnull(F.try_element_at("counts", "slot"))
    ).drop("counts")


def volume_series(transactions: DataFrame) -> DataFrame:
    """Build a half-hourly series for each outlet's active days, with day-to-date and rolling 24-hour totals."""
    previous_day_window = (
        Window.partitionBy("outlet_id").orderBy("day").rangeBetween(-1, -1)
    )
    running_window = (
        Window.partitionBy("outlet_id", "day")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # As each slot enters the rolling 24-hour window, the same slot of the previous day expires.
    expired_count = F.zeroifnull(
        F.try_element_at("old_counts", F.col("slot") - SLOTS_PER_DAY)
    )
    daily_df = active_days(
        slot_counts(transactions).repartition("outlet_id")
    ).withColumns(
        {
            f"old_{name}": F.first(name).over(previous_day_window)
            for name in ("total", "counts")
        }
    )
    return (
        explode_day_slots(daily_df)
        .withColumn("change", F.col("row_count") - expired_count)
        .select(
            "outlet_id",
            slot_start(),
            "row_count",
            F.sum("row_count").over(running_window).alias("day_to_date"),
            (F.zeroifnull("old_total") + F.sum("change").over(running_window)).alias(
                "trailing_day"
            ),
        )
    )


def weekly_profile(transactions: DataFrame) -> DataFrame:
    """Return each outlet's volume per channel by UTC weekday and hour, with its share of the channel's total."""
    hour_of_week = F.pmod("hour", WEEK // HOUR)
    return (
        transactions.filter("ts IS NOT NULL")
        .groupBy(
            "outlet_id", "cha", period_number("ts", HOUR, FIRST_MONDAY).alias("hour")
        )
        .count()
        .repartition("outlet_id", "cha")
        .groupBy(
            "outlet_id",
            "cha",
            (floor_div(hour_of_week, 24) + 1).cast("int").alias("iso_weekday"),
            (hour_of_week % 24).cast("int").alias("utc_hour"),
        )
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("active_days"))
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("outlet_id", "cha")),
        )
    )


def load_percentiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles and the peak of each outlet's row counts over its non-empty slots."""
    # Among equal counts the earliest window ranks last, so it is reported as the peak.
    rank_window = Window.partitionBy("outlet_id").orderBy("row_count", F.desc("slot"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = slot_counts(transactions).withColumns(
        {
            "rank": F.row_number().over(rank_window).cast("long"),
            "ranks": F.count("*").over(unbounded_window),
        }
    )
    return ranked_df.groupBy("outlet_id").agg(
        F.count("*").alias("active_windows"),
        *(
            F.min(
                F.when(
                    F.col("rank") * 100 >= F.col("ranks") * percentile,
                    F.col("row_count"),
                )
            ).alias(f"p{percentile}")
            for percentile in percentiles
        ),
        F.max("row_count").alias("peak"),
        F.max_by(slot_start(), "rank").alias("peak_start"),
    )


def detect_spikes(
    transactions: DataFrame,
    baseline_slots: int = SLOTS_PER_WEEK,
    z_threshold: int = 4,
    min_count: int = 10,
) -> DataFrame:
    """Find slots more than `z_threshold` standard deviations above the mean of the preceding `baseline_slots`.

    Empty slots count as 0 without being generated, since they add nothing to either sum. The comparison
    uses integer arithmetic, so a count exactly on the threshold is never flagged by a rounding error.
    """
    outlet_window = Window.partitionBy("outlet_id").orderBy("slot")

    def sum_over_baseline(value: Column) -> Column:
        # Subtracting two running totals takes linear time; a sliding frame would be recomputed for every row.
        frames = (
            outlet_window.rangeBetween(Window.unboundedPreceding, -offset)
            for offset in (1, baseline_slots + 1)
        )
        sum_before_slot, sum_before_baseline = (
            F.zeroifnull(F.sum(value).over(frame)) for frame in frames
        )
        return sum_before_slot - sum_before_baseline

    count = F.col("row_count").cast("decimal(38, 0)")
    total = F.col("total").cast("decimal(38, 0)")
    # The deviation from the mean is scaled by `baseline_slots`, and the variance by `baseline_slots` squared.
    scaled_deviation = count * baseline_slots - total
    scaled_variance = F.col("squares") * baseline_slots - total * total
    return (
        slot_counts(transactions.filter("outlet_id IS NOT NULL"))
        .withColumns(
            {
                "total": sum_over_baseline(F.col("row_count")),
                "squares": sum_over_baseline(count * count),
            }
        )
        .filter((F.col("row_count") >= min_count) & (F.col("total") > 0))
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            "outlet_id",
            slot_start(),
            "row_count",
            (F.col("total") / baseline_slots).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_slots).alias("baseline_sd"),
        )
    )
