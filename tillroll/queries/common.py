"""Shared helpers for the built-in queries."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.items import to_compact_json
from tillroll.operators.job_records import get_resume_time
from tillroll.operators.shapes import SummaryShape
from tillroll.operators.windows import HALF_HOURS, Backlog, WindowGrid
from tillroll.plans.backfill import backfill
from tillroll.plans.stores import summary_store, transaction_store
from tillroll.sources.scratch import new_scratch_folder
from tillroll.sources.store import DayStore
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)

# Default value of `now` for queries, fixed so that results are reproducible.
AS_OF = datetime(2024, 4, 11, 12, 40, 0, 250_000, tzinfo=UTC)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new path in shared scratch space, logging it so that side outputs can be found."""
    path = new_scratch_folder(spark, purpose).path
    log.info("%s: %s", purpose, path)
    return path


def create_working_copy(spark: SparkSession, data_dir: str) -> DayStore:
    """Copy all transactions from `data_dir` into a new store that a job can modify."""
    store = transaction_store(spark, scratch_path(spark, "transactions"))
    store.copy_in(read_table(spark, data_dir, "transactions"))
    return store


def create_target_store(
    spark: SparkSession, shape: SummaryShape, file_format: str = "parquet"
) -> DayStore:
    """Create an empty summary store."""
    return summary_store(spark, scratch_path(spark, shape.name), shape, file_format)


def create_backfilled_store(
    shape: SummaryShape,
    spark: SparkSession,
    data_dir: str,
    grid: WindowGrid = HALF_HOURS,
) -> DayStore:
    """Create a summary store and backfill it from all transactions."""
    target = create_target_store(spark, shape)
    backfill(shape, read_table(spark, data_dir, "transactions"), target, grid)
    return target


def load_backlog(spark: SparkSession, data_dir: str, now: datetime) -> Backlog:
    """Return the pending windows between the latest checkpoint in `data_dir` and `now`."""
    return Backlog.since(
        get_resume_time(read_table(spark, data_dir, "job_details")), now
    )


def with_json_entries(
    summaries: DataFrame, column: str = "paymentTransactions"
) -> DataFrame:
    """Serialise the doubly nested channel entries to JSON strings for client compatibility."""
    return summaries.withColumn(column, to_compact_json(column))
