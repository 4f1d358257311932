"""Factory functions for the transaction, summary and checkpoint stores used by most jobs."""

from pyspark.sql import SparkSession

from tillroll.operators.shapes import SummaryShape
from tillroll.schema import CHECKPOINT, TRANSACTION
from tillroll.sources.store import DayStore


def transaction_store(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DayStore:
    """Return a store for transactions, partitioned by the day of `ts`."""
    return DayStore(spark, path, TRANSACTION, "ts", file_format)


def summary_store(
    spark: SparkSession, path: str, shape: SummaryShape, file_format: str = "parquet"
) -> DayStore:
    """Return a store for nested summaries of one shape, partitioned by the day of `startTime`."""
    return DayStore(spark, path, shape.schema, "startTime", file_format)


def checkpoint_store(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DayStore:
    """Return a store for one job's checkpoint records."""
    return DayStore(spark, path, CHECKPOINT, file_format=file_format)
