"""Streaming windowed aggregation of orders, for either summary shape."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.instants import HALF_HOUR, HOUR, to_micros, shift_timestamp
from tillroll.operators.orders import arrival_sort_struct
from tillroll.operators.shapes import SummaryShape
from tillroll.schema import ORDER_EVENT, STRING, build_schema
from tillroll.sources.store import MicroBatch, DayStore
from tillroll.streaming.runner import FILES_PER_DAY, append_once, start_stream


def open_rejected_store(spark: SparkSession, path: str) -> DayStore:
    """Open the store of rejected events and their rejection reasons, partitioned by arrival date."""
    return DayStore(spark, path, build_schema(ORDER_EVENT, reason=STRING), "arrived_at")


def rejection_reason(allowed_lateness: timedelta) -> Column:
    """Return a column with each event's rejection reason, or null for valid events.

    Lateness is based on the event's own timestamps rather than the watermark, so the result is
    independent of micro-batch boundaries and clock skew cannot push the watermark into the future.
    """
    return (
        F.when(F.isnull("order_id"), "no_order_id")
        .when(F.isnull("ts"), "undated")
        .when(F.col("arrived_at") < F.col("ts"), "early")
        .when(F.col("arrived_at") >= shift_timestamp("ts", allowed_lateness), "late")
    )


def start_rollup(
    shape: SummaryShape,
    events_df: DataFrame,
    summary_store: DayStore,
    rejected_store: DayStore,
    checkpoint_dir: str,
    window_length: timedelta = HALF_HOUR,
    allowed_lateness: timedelta = HOUR,
    trigger_interval: timedelta | None = None,
    files_per_day: int = FILES_PER_DAY,
) -> list[StreamingQuery]:
    """Aggregate an arrival-ordered stream, appending each window once, `allowed_lateness` after it ends.

    State holds only the first event per order in each open window. When the watermark closes a
    window, all its orders are emitted in the same micro-batch and aggregated by the batch operators.
    Invalid events are written to `rejected_store` with their rejection reason.
    """
    flagged_df = events_df.withColumn("reason", rejection_reason(allowed_lateness))
    deduplicated_df = (
        flagged_df.filter("reason IS NULL")
        .withColumn("event_time", F.col("ts"))
        .withWatermark("event_time", f"{to_micros(allowed_lateness)} microseconds")
        .groupBy(
            F.window("event_time", f"{to_micros(window_length)} microseconds"),
            "order_id",
        )
        .agg(F.min(arrival_sort_struct()).alias("first"))
        .select(F.col("window.start").alias("window_start"), "first.*")
    )

    def write_summaries(orders_df: DataFrame, batch: MicroBatch) -> None:
        append_once(
            summary_store,
            shape.summarise(orders_df, window_length),
            batch,
            files_per_day,
        )

    return [
        start_stream(
            deduplicated_df,
            write_summaries,
            f"{checkpoint_dir}/summaries",
            trigger_interval,
        ),
        start_stream(
            flagged_df.filter("reason IS NOT NULL"),
            rejected_store.append,
            f"{checkpoint_dir}/refused",
            trigger_interval,
        ),
    ]
