"""Identify transactions that are past their retention period."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.instants import DAY, as_utc, timestamp_literal

RETENTION_DAYS = 30


def purge_cutoff(
    window_start: datetime | None, retention_days: int | None = RETENTION_DAYS
) -> datetime | None:
    """Return the inclusive cutoff after processing the window at `window_start`, or None if nothing expires."""
    if window_start is None or retention_days is None:
        return None
    return as_utc(window_start) - retention_days * DAY


def preview_purge(transactions: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Report per outlet what a purge through `cutoff` would delete and keep. Rows with a null `ts` are always kept."""
    is_expired = F.coalesce(F.col("ts") <= timestamp_literal(cutoff), F.lit(False))
    return transactions.groupBy("outlet_id").agg(
        timestamp_literal(cutoff).alias("purge_cutoff"),
        F.count_if(is_expired).alias("purged"),
        F.count_if(~is_expired).alias("kept"),
        F.count_if(F.isnull("ts")).alias("undated"),
        F.min(F.when(~is_expired, F.col("ts"))).alias("oldest_kept"),
    )
