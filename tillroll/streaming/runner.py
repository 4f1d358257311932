"""Start and await streaming queries that write micro-batches to stores."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.session import set_defaults
from tillroll.sources.store import MicroBatch, DayStore

# Defaults the session can override: RocksDB keeps state on disk, and checkpoints upload only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of output files, and therefore write tasks, per day partition in each stateful micro-batch.
FILES_PER_DAY = 2

_STREAM_START_LOCK = threading.Lock()


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read files under `path` recursively as a stream with a fixed schema.

    If `batch_bytes` is set, a backlog is read oldest first in micro-batches of about that size to bound state size.
    """
    rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.load(
        path, file_format, schema, recursiveFileLookup="true", **rate_limit_options
    )


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    checkpoint_dir: str,
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` for each micro-batch, resuming from `checkpoint_dir`.

    `every` is the trigger interval; if omitted, the query processes all available input and stops.
    A failed micro-batch is replayed after a restart with the same `MicroBatch` identifier.
    """

    def process_batch_with_id(batch_df: DataFrame, batch_id: int) -> None:
        # Like the batch IDs, the query ID is scoped to the checkpoint directory.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, MicroBatch(query_id, batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    with _stream_settings(stream_df.sparkSession):
        return writer.foreachBatch(process_batch_with_id).start()


def append_once(
    store: DayStore,
    rows: DataFrame,
    batch: MicroBatch,
    files_per_day: int = FILES_PER_DAY,
) -> None:
    """Idempotently append a micro-batch from a stateful stream.

    An already committed batch is written to the noop sink, because Spark must evaluate it to commit its state.
    """
    if store.has(batch):
        rows.write.format("noop").mode("append").save()
    else:
        store.append(rows, batch, files_per_day)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the state store defaults temporarily, since a query copies the session config at startup."""
    with _STREAM_START_LOCK:
        added_keys = set_defaults(spark, _STATE_SETTINGS)
        try:
            yield
        finally:
            for key in added_keys:
                spark.conf.unset(key)
