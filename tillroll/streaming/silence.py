"""Inactivity alerts for outlet feeds. Summaries cannot show inactivity because empty windows produce no rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.instants import (
    HOUR,
    from_micros,
    timestamp_literal,
    period_number,
    shift_timestamp,
)
from tillroll.schema import TIMESTAMP, STRING, build_schema
from tillroll.sources.scratch import cached
from tillroll.sources.store import MicroBatch, DayStore
from tillroll.streaming.runner import start_stream

_LAST_SEEN_SCHEMA = build_schema(outlet_id=STRING, last=TIMESTAMP)


def open_inactivity_alert_store(spark: SparkSession, path: str) -> DayStore:
    """Open the inactivity alert store. `resumed_at` is null while the outlet is still inactive."""
    return DayStore(
        spark,
        path,
        build_schema(outlet_id=STRING, silent_from=TIMESTAMP, resumed_at=TIMESTAMP),
        "silent_from",
    )


def start_inactivity_alerts(
    events_df: DataFrame,
    alert_store: DayStore,
    checkpoint_dir: str,
    timeout: timedelta = 6 * HOUR,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Open an alert when an outlet is inactive for longer than `timeout`, and close it on the outlet's next event.

    The stream must be ordered by arrival; the latest arrival across all events is used as the current time.
    State is one row per outlet, stored under `checkpoint_dir` and updated only after the alerts are written.
    """
    last_seen_store = DayStore(
        events_df.sparkSession, f"{checkpoint_dir}/last_seen", _LAST_SEEN_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if last_seen_store.has(batch):
            return
        # Gaps within a period of length `timeout` cannot exceed it, so only the first and last arrivals matter.
        periods_df = batch_df.groupBy(
            "outlet_id", period_number("arrived_at", timeout)
        ).agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
        combined_df = periods_df.select("outlet_id", "first", "last").unionByName(
            last_seen_store.read(), allowMissingColumns=True
        )
        with cached(combined_df) as activity_df:
            alert_store.upsert(
                _get_changed_alerts(activity_df, timeout),
                ["outlet_id", "silent_from"],
                batch,
            )
            last_seen_store.replace_all(
                activity_df.groupBy("outlet_id").agg(F.max("last").alias("last")), batch
            )

    return start_stream(
        events_df.select("outlet_id", "arrived_at"),
        process_batch,
        f"{checkpoint_dir}/stream",
        trigger_interval,
    )


def _get_changed_alerts(activity_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Return the alerts opened or closed by this micro-batch. Input rows from earlier batches have a null `first`."""
    max_arrival_exprs = (F.max(F.when(F.isnull("first"), F.col("last"))), F.max("last"))
    prev_max_arrival, max_arrival = (
        timestamp_literal(from_micros(micros))
        for micros in activity_df.agg(*map(F.unix_micros, max_arrival_exprs)).first()
    )
    resumed_at = F.lead("first").over(
        Window.partitionBy("outlet_id").orderBy("last", "first")
    )
    deadline = shift_timestamp("silent_from", timeout)
    still_open = F.isnull("resumed_at") & (prev_max_arrival > deadline).eqNullSafe(True)
    return (
        activity_df.filter("outlet_id IS NOT NULL")
        .select(
            "outlet_id",
            F.col("last").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .filter((F.coalesce("resumed_at", max_arrival) > deadline) & ~still_open)
    )
