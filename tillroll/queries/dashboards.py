"""Queries for outlet dashboard requests and reports."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import mix, rankings, requests, volume
from tillroll.queries.common import with_json_entries
from tillroll.sources.tables import read_table


def range_facet_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three facet histograms over the transactions matching each request."""
    return requests.histograms_for(
        _read_requests(spark, data_dir), _transactions(spark, data_dir)
    )


def summary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored summaries for each request's outlet and time range."""
    archive = with_json_entries(
        read_table(spark, data_dir, "summary_archive"), "payment_transactions"
    )
    return requests.documents_for(_read_requests(spark, data_dir), archive)


def summary_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions matching each request using only the stored combination summaries."""
    return requests.filter_counts_for(
        _read_requests(spark, data_dir), read_table(spark, data_dir, "summary_archive")
    )


def top_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's five most common dimension combinations."""
    return rankings.most_common_combinations(_transactions(spark, data_dir))


def busiest_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten outlets by transaction count per day and currency."""
    return rankings.daily_top_outlets(_transactions(spark, data_dir))


def cross_border_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each outlet's transactions by shopper location and card issuing country."""
    return mix.compute_country_corridors(_transactions(spark, data_dir))


def returning_shopper_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of returning shoppers per outlet and channel."""
    return mix.compute_returning_trend(_transactions(spark, data_dir))


def facet_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each outlet's three facet distributions."""
    return mix.compute_weekly_drift(_transactions(spark, data_dir))


def outlet_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled half-hourly time series per outlet, with running totals."""
    return volume.volume_series(_transactions(spark, data_dir))


def outlet_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction volume by weekday and hour for each outlet and channel."""
    return volume.weekly_profile(_transactions(spark, data_dir))


def outlet_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outlet's p50, p95, p99 and peak half-hourly transaction counts."""
    return volume.load_percentiles(_transactions(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect half-hour windows where an outlet's volume far exceeds its trailing seven-day baseline."""
    return volume.detect_spikes(_transactions(spark, data_dir))


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "summary_requests")
