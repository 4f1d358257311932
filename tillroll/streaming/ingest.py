"""Streaming ingestion into transaction tables from the order feed or export files."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.orders import arrival_sort_struct, order_dedup_keys
from tillroll.plans.ingest import DocumentTables
from tillroll.sources.exports import ExportFolder
from tillroll.sources.store import MicroBatch, DayStore
from tillroll.streaming.runner import FILES_PER_DAY, append_once, start_stream


def start_order_deduplication(
    events: DataFrame,
    store: DayStore,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = None,
    files_per_day: int = FILES_PER_DAY,
) -> StreamingQuery:
    """Deduplicate a stream of events in arrival order, appending the first event of each order.

    Duplicates can arrive arbitrarily late, so keyed state is retained for every order; the cost of a micro-batch
    depends only on its size. `dropDuplicates` would keep an arbitrary event within a batch and shuffle all
    duplicates of an order to one task, whereas an aggregation keeps the first and combines map-side.
    """
    new_orders_df = (
        # In a stream this is the micro-batch timestamp, which is stable across retries.
        events.withColumn("batch_time", F.current_timestamp())
        .groupBy(*order_dedup_keys())
        .agg(
            F.min(arrival_sort_struct()).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("only_in_this_batch"),
        )
        .filter("only_in_this_batch")
        .select("order_id", "first.*")
    )
    append_batch = partial(append_once, store, files_per_day=files_per_day)
    return start_stream(
        new_orders_df,
        append_batch,
        checkpoint_dir,
        trigger_interval,
        output_mode="update",
    )


def start_document_ingest(
    exports: ExportFolder,
    tables: DocumentTables,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Parse export files as they arrive, and store or quarantine each line."""

    def process_batch(files_df: DataFrame, batch: MicroBatch) -> None:
        tables.append(exports.lines(files_df), batch)

    return start_stream(
        exports.stream(batch_bytes), process_batch, checkpoint_dir, trigger_interval
    )
