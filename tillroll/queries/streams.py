"""Queries that run the streaming jobs over historical data.

Each query replays a full table in a few batches. The job is restarted for every batch, as it would be
by a scheduler, and recovers the state of earlier runs only from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.shapes import COMBINATION, FACET, SummaryShape
from tillroll.plans.ingest import DocumentTables
from tillroll.queries.common import create_target_store, scratch_path, with_json_entries
from tillroll.schema import ORDER_EVENT
from tillroll.sources.store import DayStore
from tillroll.sources.tables import read_table
from tillroll.streaming import counters, ingest, rollups, silence
from tillroll.streaming.replay import replay_exports, replay_in_order
from tillroll.streaming.runner import await_all


def stream_facet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit facet summaries per window as orders arrive, with one hour of allowed lateness."""
    return with_json_entries(_run_streaming_rollup(FACET, spark, data_dir))


def stream_combination_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit combination summaries per window as orders arrive, with one hour of allowed lateness."""
    return _run_streaming_rollup(COMBINATION, spark, data_dir)


def stream_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed, writing each order to the store exactly once."""
    store = DayStore(spark, scratch_path(spark, "orders"), ORDER_EVENT, "ts")
    checkpoint_dir = scratch_path(spark, "progress")
    for events in replay_in_order(
        read_table(spark, data_dir, "order_events"), "arrived_at"
    ):
        await_all([ingest.start_order_deduplication(events, store, checkpoint_dir)])
    return store.read()


def stream_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive and return stored and quarantined line counts per export."""
    tables = DocumentTables.at(spark, scratch_path(spark, "documents"))
    checkpoint_dir = scratch_path(spark, "progress")
    for exports in replay_exports(read_table(spark, data_dir, "transaction_docs")):
        await_all([ingest.start_document_ingest(exports, tables, checkpoint_dir)])
    return tables.account()


def stream_corrected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running daily counts per outlet, currency and channel, applying order corrections."""
    count_store = counters.daily_count_store(spark, scratch_path(spark, "daily-counts"))
    checkpoint_dir = scratch_path(spark, "progress")
    for events in replay_in_order(
        read_table(spark, data_dir, "order_events"), "arrived_at"
    ):
        await_all(
            [counters.start_corrected_counts(events, count_store, checkpoint_dir)]
        )
    return count_store.read()


def stream_sliding_outlet_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain transaction counts per outlet over two-hour windows that slide every 30 minutes."""
    volume_store = counters.sliding_volume_store(spark, scratch_path(spark, "volumes"))
    checkpoint_dir = scratch_path(spark, "progress")
    for transactions in replay_in_order(
        read_table(spark, data_dir, "transactions"), "ts"
    ):
        await_all(
            [counters.start_sliding_volume(transactions, volume_store, checkpoint_dir)]
        )
    return volume_store.read()


def stream_outlet_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an outlet's feed is inactive for more than six hours, and record when it resumes."""
    alert_store = silence.open_inactivity_alert_store(
        spark, scratch_path(spark, "alerts")
    )
    checkpoint_dir = scratch_path(spark, "progress")
    for events in replay_in_order(
        read_table(spark, data_dir, "order_events"), "arrived_at"
    ):
        await_all(
            [silence.start_inactivity_alerts(events, alert_store, checkpoint_dir)]
        )
    return alert_store.read()


def _run_streaming_rollup(
    shape: SummaryShape, spark: SparkSession, data_dir: str
) -> DataFrame:
    target = create_target_store(spark, shape)
    rejected_store = rollups.open_rejected_store(spark, scratch_path(spark, "refused"))
    checkpoint_dir = scratch_path(spark, "progress")
    for events in replay_in_order(
        read_table(spark, data_dir, "order_events"), "arrived_at"
    ):
        await_all(
            rollups.start_rollup(shape, events, target, rejected_store, checkpoint_dir)
        )
    return target.read()
