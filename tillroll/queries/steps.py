"""Intermediate steps of the summary jobs, exposed as tables for ad hoc queries and tracing results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.instants import DAY, timestamp_literal, shift_timestamp
from tillroll.functions.labels import combination_label
from tillroll.operators import combinations, facets
from tillroll.operators.retention import RETENTION_DAYS
from tillroll.operators.shapes import SPLIT_FACET
from tillroll.operators.windows import (
    HALF_HOURS,
    WindowGrid,
    iso_bounds,
    filter_time_range,
)
from tillroll.queries.common import AS_OF, load_backlog, with_json_entries
from tillroll.schema import FACETS
from tillroll.sources.tables import read_table


def pending_transactions(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the next run's transactions, from the checkpoint to the end of the last completed window."""
    backlog = load_backlog(spark, data_dir, now)
    return filter_time_range(_transactions(spark, data_dir), backlog.start, backlog.end)


def checkpoint_progress(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count the transactions per outlet that the next run will skip, process or defer."""
    backlog = load_backlog(spark, data_dir, now)
    ts = F.col("ts")
    start = timestamp_literal(backlog.start)
    end = timestamp_literal(backlog.end)
    return (
        _transactions(spark, data_dir)
        .groupBy("outlet_id")
        .agg(
            F.count_if(ts < start).alias("before_checkpoint"),
            F.count_if(ts.between(start, end)).alias("pending"),
            F.count_if(ts > end).alias("unfinished"),
            F.count_if(ts.isNull()).alias("undated"),
        )
    )


def tumbling_windows(
    spark: SparkSession, data_dir: str, grid: WindowGrid = HALF_HOURS
) -> DataFrame:
    """Return each timestamped transaction with its window bounds, in the ISO format used by summaries."""
    return grid.assign(_transactions(spark, data_dir)).select(
        "order_id", "ts", *iso_bounds(grid.length)
    )


def inclusive_windows(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Assign transactions to the catch-up jobs' windows, which are checkpoint-aligned with inclusive bounds."""
    return tumbling_windows(spark, data_dir, load_backlog(spark, data_dir, now).grid)


def transaction_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's half-hour window end and retention expiry time."""
    return _transactions(spark, data_dir).select(
        "order_id",
        "ts",
        shift_timestamp(HALF_HOURS.start_of(), HALF_HOURS.length).alias("window_end"),
        shift_timestamp("ts", RETENTION_DAYS * DAY).alias("expires_at"),
    )


def transaction_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each transaction into one row per non-null facet."""
    return facets.explode_facets(_transactions(spark, data_dir), ["order_id"])


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per outlet, currency, channel and facet value over the full history."""
    return facets.count_facets(_transactions(spark, data_dir), facets.CHANNEL_KEYS)


def shopper_location_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of shopper locations per outlet, currency and channel."""
    return facets.facet_histogram(
        _transactions(spark, data_dir), facets.CHANNEL_KEYS, "sloc"
    )


def card_country_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of card-issuing countries per outlet, currency and channel."""
    return facets.facet_histogram(
        _transactions(spark, data_dir), facets.CHANNEL_KEYS, "cic"
    )


def shopper_type_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of shopper types (new or returning) per outlet, currency and channel."""
    return facets.facet_histogram(
        _transactions(spark, data_dir), facets.CHANNEL_KEYS, "sty"
    )


def channel_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three facet histograms into one row per outlet, currency and channel that has at least one."""
    transactions = _transactions(spark, data_dir)
    keys = facets.CHANNEL_KEYS
    return facets.merge_histograms(
        [facets.facet_histogram(transactions, keys, facet) for facet in FACETS], keys
    )


def split_entry_summaries(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build the backlog's facet summaries in the archive format, which splits null-key channel entries by facet."""
    backlog = load_backlog(spark, data_dir, now)
    windowed = backlog.assign(_transactions(spark, data_dir))
    return with_json_entries(SPLIT_FACET.summarise(windowed, backlog.grid.length))


def transaction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's label as used in combination summaries."""
    return _transactions(spark, data_dir).select(
        "order_id", combination_label().alias("label")
    )


def combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per outlet and dimension combination over the full history."""
    return combinations.count_combinations(
        _transactions(spark, data_dir), ["outlet_id"]
    )


def outlet_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect labelled combination counts over the full history into one array per outlet."""
    return combinations.nest_combinations(
        combination_counts(spark, data_dir), ["outlet_id"]
    )


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")
