"""Approximate aggregation, estimation and machine learning queries."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models import (
    anomalies,
    card_country,
    country_tables,
    forecast,
    peers,
    segments,
)
from tillroll.operators import sketches
from tillroll.queries.common import AS_OF, scratch_path
from tillroll.sources.scratch import materialise
from tillroll.sources.store import DayStore
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)

TRAINING_END = datetime(2024, 4, 1, tzinfo=UTC)
FIRST_FORECAST_DAY = date(2024, 4, 4)


def approx_active_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct outlet count for each facet value, per day, per week and overall."""
    return sketches.estimate_active_outlets(_transactions(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily order sketches per outlet and estimate distinct order counts from the stored sketches."""
    store = DayStore(
        spark,
        scratch_path(spark, "order-sketches"),
        sketches.ORDER_SKETCH_SCHEMA,
        "arrival_day",
    )
    store.upsert(
        sketches.daily_order_sketches(read_table(spark, data_dir, "order_events")),
        ["arrival_day"],
    )
    return sketches.estimate_distinct_orders(store.read())


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per day and channel, for tuning the allowed lateness of windows."""
    return sketches.estimate_delay_quantiles(
        read_table(spark, data_dir, "order_events")
    )


def approx_frequent_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlet and dimension combinations that account for at least 0.1% of all transactions."""
    return sketches.estimate_frequent_combinations(_transactions(spark, data_dir))


def similar_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each outlet's five nearest neighbours by channel, currency and shopper distribution."""
    return peers.find_nearest_peers(_transactions(spark, data_dir))


def missing_country_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each outlet's location by card country contingency table, allocating rows missing one value."""
    return country_tables.allocate_missing_countries(_transactions(spark, data_dir))


def country_pairs_from_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint distribution of location and card country for periods with only facet summaries."""
    return country_tables.estimate_pair_shares(
        read_table(spark, data_dir, "summary_archive"), _transactions(spark, data_dir)
    )


def outlet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets into five segments, save the centroids, and assign each outlet to the nearest one."""
    features = materialise(
        segments.build_outlet_features(_transactions(spark, data_dir))
    )
    store = segments.centre_store(spark, scratch_path(spark, "segments"))
    segments.save_centres(store, segments.fit_centres(features))
    return segments.assign_segments(features, segments.load_centres(store))


def card_country_imputation(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Fit and save card country rules, apply them to rows outside the training set, and log the accuracy."""
    training, holdout = card_country.split_for_training(
        _transactions(spark, data_dir), training_end
    )
    store = card_country.rule_store(spark, scratch_path(spark, "card-country-rules"))
    store.replace_all(card_country.fit_rules(training))
    scored = card_country.predict(holdout, store.read())
    predictions = materialise(
        scored.select("order_id", "sloc", "cic", "predicted_cic", "confidence")
    )
    log.info(
        "card country: %s", card_country.evaluate_accuracy(predictions, store.read())
    )
    return predictions.select(
        "order_id", F.col("cic").alias("actual_cic"), "predicted_cic", "confidence"
    )


def outlet_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Backtest each outlet's volume forecast for the week starting on `first_day` and log the error metrics."""
    backtest_results = forecast.backtest(
        materialise(forecast.daily_counts(_transactions(spark, data_dir))), first_day
    )
    log.info("volume forecast: %s", forecast.compute_forecast_errors(backtest_results))
    return backtest_results


def window_anomaly_scores(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute anomaly scores per outlet and half-hour window to detect card testing and broken feeds."""
    return anomalies.score_windows(_transactions(spark, data_dir), now)


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")
