"""Queries for duplicates, corrections and late arrivals in the at-least-once order feed."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.orders import correction_report, deduplicate, lateness_report
from tillroll.operators.shapes import COMBINATION
from tillroll.plans.corrections import merge_and_refresh, merge_events, repair_windows
from tillroll.queries.common import (
    create_backfilled_store,
    scratch_path,
    create_working_copy,
)
from tillroll.schema import ORDER_EVENT
from tillroll.sources.store import DayStore
from tillroll.sources.tables import read_table


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, returning the first event and the delivery count for each order."""
    return deduplicate(read_table(spark, data_dir, "order_events"))


def merge_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the transaction store and return all stored orders with their merge outcome."""
    quarantine = DayStore(spark, scratch_path(spark, "quarantine"), ORDER_EVENT)
    return merge_events(
        create_working_copy(spark, data_dir),
        read_table(spark, data_dir, "order_events"),
        quarantine,
    )


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that arrive after their window closes, per outlet and grace period."""
    return lateness_report(read_table(spark, data_dir, "order_events"))


def late_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill summaries, then repair and return the outlet windows affected by late orders."""
    store = create_working_copy(spark, data_dir)
    events = read_table(spark, data_dir, "order_events")
    return repair_windows(
        COMBINATION,
        store,
        events,
        create_backfilled_store(COMBINATION, spark, data_dir),
    )


def corrected_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill summaries, merge the feed into the transactions, and return the refreshed summaries."""
    target = create_backfilled_store(COMBINATION, spark, data_dir)
    merge_and_refresh(
        COMBINATION,
        create_working_copy(spark, data_dir),
        read_table(spark, data_dir, "order_events"),
        target,
    )
    return target.read()


def order_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections per outlet and field to gauge the error in summaries built from first events."""
    return correction_report(read_table(spark, data_dir, "order_events"))
