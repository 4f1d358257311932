"""Detect volume and mix anomalies per outlet and half-hour window.

All scores are square roots of likelihood-ratio statistics, so they can be read as z-scores. Baselines are
estimated per outlet and are robust to a single event. Card testing appears as a volume spike with one
dominant value; a broken feed appears as a shortfall, or as a dimension that is suddenly null.

Most outlets have too little volume for a gap of a few hours to be significant, so the whole feed is also
scored as an extra series, flagged by `whole_feed`. Rows with a null outlet form their own series.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.instants import (
    HALF_HOUR,
    floor_div,
    floor_to_period,
    timestamp_literal,
    period_number,
    period_start,
)
from tillroll.operators.volume import (
    SLOTS_PER_DAY,
    SLOTS_PER_WEEK,
    active_days,
    explode_day_slots,
    slot_counts,
    slot_start,
)
from tillroll.schema import DIMENSIONS

# Length of the rolling shortfall window in half-hour slots, ending with the slot being scored.
SHORTFALL_SLOTS = 6

# Weight, in transactions, of the flat prior on each of the hourly and weekday profiles.
_PRIOR_ROWS = 10


def score_windows(transactions: DataFrame, now: datetime) -> DataFrame:
    """Score each half-hour window completed by `now` on each series' active days, including empty windows.

    Consecutive days without rows, up to the next active day or `now`, collapse into one row per gap.
    `volume_score` is positive for a spike and negative for a drop, and `shortfall_score` grows while a
    drop lasts. `mix_score` refers to the most over-represented value, identified by `unusual_dimension`
    and `unusual_value`. `score` combines all three.
    """
    completed = transactions.filter(
        F.col("ts") < floor_to_period(timestamp_literal(now), HALF_HOUR)
    )
    outlet_key = F.struct("outlet_id", F.lit(False).alias("whole_feed"))
    feed_key = F.struct(
        F.lit(None).cast("string").alias("outlet_id"), F.lit(True).alias("whole_feed")
    )
    series_rows = completed.withColumn(
        "outlet_id", F.explode(F.array(outlet_key, feed_key))
    )
    counts = slot_counts(series_rows).repartition("outlet_id")
    end_slot = period_number(timestamp_literal(now), HALF_HOUR)
    slots = _expected_counts(
        _with_activity_gaps(active_days(counts), end_slot), end_slot
    )
    mix_score = F.zeroifnull("mix.score")
    scored = _volume_scores(slots).join(
        _mix_scores(series_rows), ["outlet_id", "slot"], "left"
    )
    return scored.select(
        "outlet_id.*",
        slot_start(),
        period_start(F.coalesce("silent_until", F.col("slot") + 1), HALF_HOUR).alias(
            "window_end"
        ),
        "row_count",
        "expected_count",
        "volume_score",
        "shortfall_score",
        mix_score.alias("mix_score"),
        F.col("mix.dimension").alias("unusual_dimension"),
        F.col("mix.value").alias("unusual_value"),
        F.hypot(F.greatest(F.abs("volume_score"), "shortfall_score"), mix_score).alias(
            "score"
        ),
    )


def _outlet_window(*columns: str) -> WindowSpec:
    return Window.partitionBy("outlet_id", *columns)


def _log_ratio_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _poisson_deviance(observed: Column, expected: Column) -> Column:
    return F.greatest(
        2 * (_log_ratio_term(observed, expected) - observed + expected), F.lit(0.0)
    )


def _with_activity_gaps(days: DataFrame, end_slot: Column) -> DataFrame:
    """Add a `silence` struct with the end slot and expected row count of the gap after each active day, if any.

    A weekday's expected volume is its average over active weeks, so regular closing days are not penalised.
    A gap is scored only if the series `was_trading` before it, which excludes gaps after outlier timestamps.
    """
    day = F.col("day")
    total = F.col("total")
    ordered_window = _outlet_window().orderBy("day")
    gap_start = (day + 1) * SLOTS_PER_DAY
    gap_end = F.col("next_slot")

    def expected_gap_rows(weekday: int) -> Column:
        def count_slots_before(slot: Column) -> Column:
            slots_this_week = F.greatest(
                F.pmod(slot, SLOTS_PER_WEEK) - weekday * SLOTS_PER_DAY, F.lit(0)
            )
            return floor_div(slot, SLOTS_PER_WEEK) * SLOTS_PER_DAY + F.least(
                slots_this_week, F.lit(SLOTS_PER_DAY)
            )

        volume = F.sum(F.when(F.pmod(day, 7) == weekday, total).otherwise(0)).over(
            _outlet_window()
        )
        return (
            volume
            / SLOTS_PER_DAY
            * (count_slots_before(gap_end) - count_slots_before(gap_start))
        )

    active_weeks = F.count_if(
        ~floor_div(day, 7).eqNullSafe(floor_div(F.col("previous"), 7))
    ).over(_outlet_window())
    has_normal_volume = 2 * F.max(total).over(
        ordered_window.rangeBetween(-6, 0)
    ) >= F.avg(total).over(_outlet_window())
    gap = F.struct(
        gap_end.alias("until"),
        (sum(map(expected_gap_rows, range(7))) / active_weeks).alias("expected"),
        (F.isnotnull("previous") & has_normal_volume).alias("was_trading"),
    )
    lag_lead_columns = {
        "previous": F.lag(day).over(ordered_window),
        "next_slot": F.coalesce(
            F.lead(day).over(ordered_window) * SLOTS_PER_DAY, end_slot
        ),
    }
    return days.withColumns(lag_lead_columns).withColumns(
        {
            "silence": F.when(gap_start < gap_end, gap),
            "follows_a_day": F.col("previous") == day - 1,
        }
    )


def _expected_counts(days: DataFrame, end_slot: Column) -> DataFrame:
    """Estimate the count of each slot before `end_slot` as the series' mean for that hour times its weekday factor."""
    mean = F.col("mean")
    day_measures = (
        "total",
        "peak",
        F.least(end_slot - F.col("day") * SLOTS_PER_DAY, F.lit(SLOTS_PER_DAY)),
    )
    slot_measures = ("row_count", "row_count", F.lit(1))

    def mean_without_peak(
        measures: tuple, window: WindowSpec, prior: Column, prior_rows: int
    ) -> Column:
        total, peak, num_slots = measures
        trimmed_total = F.sum(total).over(window) - F.max(peak).over(window)
        return (trimmed_total + prior_rows) / (
            F.sum(num_slots).over(window) - 1 + prior_rows / prior
        )

    series = days.withColumns(
        {
            "mean": mean_without_peak(day_measures, _outlet_window(), F.lit(1.0), 1),
            "weekday": F.pmod("day", 7),
        }
    )
    profiled = series.withColumn(
        "weekday_mean",
        mean_without_peak(day_measures, _outlet_window("weekday"), mean, _PRIOR_ROWS),
    )
    baseline = (
        mean_without_peak(slot_measures, _outlet_window("hour"), mean, _PRIOR_ROWS)
        * F.col("weekday_mean")
        / mean
    )
    # Represent each gap as an extra row after the last slot of the preceding active day.
    precedes_gap = F.isnotnull("silence") & (
        F.pmod(F.col("slot") + 1, SLOTS_PER_DAY) == 0
    )
    is_gap = F.col("extra") == 1
    return (
        explode_day_slots(profiled)
        .filter(F.col("slot") < end_slot)
        .withColumn("extra", F.explode(F.sequence(F.lit(0), precedes_gap.cast("int"))))
        .withColumns(
            {
                "slot": F.col("slot") + F.col("extra"),
                "row_count": F.when(is_gap, 0).otherwise(F.col("row_count")),
                "silent_until": F.when(is_gap, F.col("silence.until")),
                "hour": F.when(~is_gap, F.pmod(floor_div(F.col("slot"), 2), 24)),
            }
        )
        .withColumn(
            "expected_count",
            F.when(is_gap, F.col("silence.expected") + mean).otherwise(baseline),
        )
    )


def _volume_scores(slots: DataFrame) -> DataFrame:
    """Score counts by Poisson deviance, scaled down for overdispersed series.

    The first day after a closure may be an opening day or the result of an outlier timestamp. On that day,
    drops are scored only while the cumulative count is at least half the cumulative expected count.
    """
    ordered_window = _outlet_window().orderBy("day", "slot")
    intraday_window = (
        _outlet_window("day")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rolling_window = ordered_window.rowsBetween(1 - SHORTFALL_SLOTS, Window.currentRow)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.col("row_count")
    expected = F.col("expected_count")
    was_open = F.col("was_open")

    def score(observed: Column, baseline: Column) -> Column:
        magnitude = F.sqrt(
            _poisson_deviance(observed, baseline) / F.greatest("dispersion", F.lit(1.0))
        )
        return (
            F.when(observed >= baseline, magnitude)
            .when(was_open, -magnitude)
            .otherwise(0.0)
        )

    is_contiguous = F.col("slot") - F.min("slot").over(rolling_window) < SHORTFALL_SLOTS
    has_min_volume = 2 * F.sum(count).over(intraday_window) >= F.sum(expected).over(
        intraday_window
    )
    is_slot = F.isnull("silent_until")
    is_trading = F.when(is_slot, F.col("follows_a_day") | has_min_volume).otherwise(
        F.col("silence.was_trading")
    )
    return (
        slots.withColumn("was_open", is_trading)
        .withColumns(
            {
                "dispersion": F.avg(
                    F.when(was_open & is_slot, _poisson_deviance(count, expected))
                ).over(full_window),
                "recent": F.sum(count).over(rolling_window),
                "recently_expected": F.when(
                    is_contiguous, F.sum(expected).over(rolling_window)
                ),
            }
        )
        .withColumn("volume_score", score(count, expected))
        .withColumn(
            "shortfall_score",
            F.abs(
                F.least(score(F.col("recent"), F.col("recently_expected")), F.lit(0.0))
            ),
        )
    )


def _mix_scores(transactions: DataFrame) -> DataFrame:
    """Find each slot's most over-represented value relative to all other slots, scored by binomial deviance."""
    count = F.col("count")
    slot_total = F.col("size")
    expected = F.col("expected")
    count_in_other_slots = (
        F.sum(count).over(_outlet_window("dimension", "value")) - count
    )
    baseline_share = (count_in_other_slots + 0.5) / (
        F.sum(count).over(_outlet_window("dimension")) - slot_total + 1
    )
    deviance = 2 * (
        _log_ratio_term(count, expected)
        + _log_ratio_term(slot_total - count, slot_total - expected)
    )
    score = F.sqrt(F.greatest(deviance, F.lit(0.0)))
    return (
        transactions.withColumn("slot", period_number("ts", HALF_HOUR))
        .unpivot(["outlet_id", "slot"], list(DIMENSIONS), "dimension", "value")
        .groupBy("outlet_id", "dimension", "value", "slot")
        .count()
        .repartition("outlet_id", "dimension")
        .withColumn("size", F.sum(count).over(_outlet_window("dimension", "slot")))
        .withColumn("expected", slot_total * baseline_share)
        .filter(count > expected)
        .groupBy("outlet_id", "slot")
        .agg(F.max(F.struct(score.alias("score"), "dimension", "value")).alias("mix"))
    )
