"""Forecast each outlet's daily volume for the coming week.

A day's expected count is the outlet's level times a weekday factor. The factors are pooled across all
outlets, as most have too few rows to estimate their own. The level is an exponentially weighted mean of
all days since the outlet opened. Because bursts skew the counts, the forecast is the median of a
negative binomial with the outlet's own dispersion, which minimises the absolute error.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.instants import utc_day

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 14

_DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)

# Pseudo-count added to every weekday to keep the factors near 1 when data is sparse.
_WEEKDAY_PRIOR = 200

# An outlet is considered closed once the negative log-probability of its recent inactivity exceeds this.
_CLOSURE_THRESHOLD = 6


class ForecastErrors(NamedTuple):
    """Total absolute errors of the forecast and of a seasonal naive baseline that repeats last week."""

    forecast: float
    last_week: float


def daily_counts(transactions: DataFrame) -> DataFrame:
    """Compute `row_count` per outlet and `utc_day`, the only input data the forecast needs."""
    valid_rows = transactions.filter("outlet_id IS NOT NULL AND ts IS NOT NULL")
    return valid_rows.groupBy("outlet_id", utc_day("ts").alias("utc_day")).agg(
        F.count("*").alias("row_count")
    )


def forecast_week(counts: DataFrame, first_day: date) -> DataFrame:
    """Return a daily `forecast` for the seven days from `first_day`, for every outlet with earlier counts."""
    age = F.col("age")
    count = F.col("row_count").cast("double")
    history = counts.withColumn("age", F.datediff(F.lit(first_day), "utc_day")).filter(
        age > 0
    )
    factors = _weekday_factors(history)

    def sum_weekday_weights(days_back: int) -> Column:
        """Sum the decay weights of the day `days_back` days ago and every seventh day before it since the outlet opened."""
        weeks = F.floor((F.max(age) - days_back) / 7) + 1
        return (1 - F.pow(_DAILY_DECAY**7, weeks)) * (
            _DAILY_DECAY**days_back / (1 - _DAILY_DECAY**7)
        )

    # Days without rows contribute only to these sums, which depend only on the outlet's age.
    weekdays = [
        (sum_weekday_weights(days_back), factors[-days_back % 7])
        for days_back in range(1, 8)
    ]
    weighted_count = count * F.pow(_DAILY_DECAY, age)
    weekday_factor = F.get(F.lit(factors), F.pmod(-age, 7))
    outlet_stats = history.groupBy("outlet_id").agg(
        F.sum(weighted_count).alias("volume"),
        F.sum(count * weighted_count / weekday_factor).alias("squares"),
        sum(weight for weight, _ in weekdays).alias("total_weight"),
        sum(weight * factor for weight, factor in weekdays).alias("exposure"),
        (F.min(age) - 1).alias("silent_days"),
    )

    level = F.col("volume") / F.col("exposure")
    variance_to_mean = (F.try_divide("squares", level) - F.col("volume")) / F.col(
        "total_weight"
    )
    dispersion = F.greatest(variance_to_mean, F.lit(1.001))
    gap_neg_log_prob = (
        F.col("silent_days") * level * F.log(dispersion) / (dispersion - 1)
    )
    median = F.greatest(level * F.col("factor") - (2 * dispersion - 1) / 6, F.lit(0.0))
    return outlet_stats.select(
        "*", F.posexplode(F.lit(factors)).alias("days_ahead", "factor")
    ).select(
        "outlet_id",
        F.date_add(F.lit(first_day), "days_ahead").alias("utc_day"),
        F.when(gap_neg_log_prob > _CLOSURE_THRESHOLD, 0.0)
        .otherwise(median)
        .alias("forecast"),
    )


def backtest(counts: DataFrame, first_day: date) -> DataFrame:
    """Join the week's forecast with each day's `actual_count` and `last_week_count`."""
    join_keys = ["outlet_id", "utc_day"]
    actual = counts.withColumnRenamed("row_count", "actual_count")
    last_week = counts.select("outlet_id", F.date_add("utc_day", 7), "row_count").toDF(
        *join_keys, "last_week_count"
    )
    joined = (
        forecast_week(counts, first_day)
        .join(actual, join_keys, "left")
        .join(last_week, join_keys, "left")
    )
    return joined.select(
        *join_keys, "actual_count", "last_week_count", "forecast"
    ).fillna(0)


def compute_forecast_errors(backtest_results: DataFrame) -> ForecastErrors:
    """Compute total absolute errors from the output of `backtest`."""
    abs_errors = (
        F.sum(F.abs(F.col(column) - F.col("actual_count")))
        for column in ("forecast", "last_week_count")
    )
    return ForecastErrors(
        *(float(total or 0) for total in backtest_results.agg(*abs_errors).first())
    )


def _weekday_factors(history: DataFrame) -> list[float]:
    """Return each forecast day's relative volume, from the exponentially weighted mean of observed days on its weekday."""
    weight = F.pow(_DAILY_DECAY, "age")
    daily_totals = history.groupBy("age").agg(F.sum("row_count").alias("row_count"))
    sums = (
        daily_totals.groupBy(F.pmod(-F.col("age"), 7))
        .agg(F.sum(F.col("row_count") * weight), F.sum(weight))
        .collect()
    )
    observed = {
        days_ahead: (volume, weights)
        for days_ahead, volume, weights in sums
        if volume > 0
    }
    if not observed:
        return [1.0] * HORIZON_DAYS
    overall_mean = sum(volume for volume, _ in observed.values()) / sum(
        weights for _, weights in observed.values()
    )
    means = [
        (volume + _WEEKDAY_PRIOR) / (weights + _WEEKDAY_PRIOR / overall_mean)
        for volume, weights in (
            observed.get(days_ahead, (0, 0)) for days_ahead in range(HORIZON_DAYS)
        )
    ]
    return [mean * len(means) / sum(means) for mean in means]
