"""Serving tables of live counts for out-of-order streams.

Arbitrarily late data is accepted, so counts cannot be finalised with a watermark. Each micro-batch applies its
deltas to the affected partitions of the serving table and reads only those partitions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.instants import (
    HALF_HOUR,
    HOUR,
    floor_to_period,
    to_micros,
    utc_day,
)
from tillroll.functions.shoppers import is_cross_border, is_new, is_returning
from tillroll.schema import DATE, TIMESTAMP, INT, LONG, STRING, build_schema
from tillroll.sources.store import MicroBatch, DayStore
from tillroll.streaming.runner import start_stream

_DAILY_KEY = build_schema(utc_day=DATE, outlet_id=STRING, cur=STRING, cha=STRING)
_SLIDING_KEY = build_schema(
    window_start=TIMESTAMP, window_end=TIMESTAMP, outlet_id=STRING
)

# Event fields that affect the counts. A version is these fields as JSON, prefixed with a hex arrival sort key.
_COUNTED_FIELDS_SCHEMA = build_schema(
    day=INT, outlet_id=STRING, cur=STRING, cha=STRING, sty=STRING
)
_ARRIVAL_DIGITS = 32


def daily_count_store(spark: SparkSession, path: str) -> DayStore:
    """Return the serving table for `start_corrected_counts`."""
    schema = build_schema(
        _DAILY_KEY, order_count=LONG, new_count=LONG, returning_count=LONG
    )
    return DayStore(spark, path, schema, "utc_day")


def sliding_volume_store(
    spark: SparkSession, path: str, length: timedelta = 2 * HOUR
) -> DayStore:
    """Return the serving table for `start_sliding_volume`. A row's windows span at most two partitions."""
    schema = build_schema(
        _SLIDING_KEY, row_count=LONG, new_count=LONG, cross_border_count=LONG
    )
    return DayStore(spark, path, schema, "window_start", period=length)


def start_sliding_volume(
    transactions: DataFrame,
    volumes: DayStore,
    progress: str,
    length: timedelta = 2 * HOUR,
    step: timedelta = HALF_HOUR,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain sliding window counts of transactions, new shoppers and cross-border payments per outlet."""
    if length % step:
        raise ValueError(
            f"the window length {length} is no multiple of the step {step}"
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Pre-aggregate by slide interval, so the overlapping windows replicate counts rather than raw rows.
        step_counts_df = batch_df.groupBy(
            floor_to_period("ts", step).alias("step"), "outlet_id"
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(is_new()).alias("new_count"),
            F.count_if(is_cross_border()).alias("cross_border_count"),
        )
        window = F.window(
            "step",
            f"{to_micros(length)} microseconds",
            f"{to_micros(step)} microseconds",
        )
        deltas_df = step_counts_df.withColumn("window", window).withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        volumes.add_counts(deltas_df, _SLIDING_KEY.names, batch)

    return start_stream(transactions, process_batch, progress, every)


def start_corrected_counts(
    events: DataFrame, counts: DayStore, progress: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain daily order counts per outlet, currency and channel, using each order's latest event.

    A stateful aggregation tracks the versions of each order. A newer version decrements the order's old group
    and increments its new one, so a micro-batch touches only its own orders. Versions in the same Arrow batch,
    such as a burst of retries, are deduplicated to the latest one.
    """

    def process_batch(changes_df: DataFrame, batch: MicroBatch) -> None:
        counts.add_counts(_compute_count_deltas(changes_df), _DAILY_KEY.names, batch)

    return start_stream(
        _get_order_changes(_get_order_versions(events)),
        process_batch,
        progress,
        every,
        output_mode="update",
    )


def _get_order_versions(events: DataFrame) -> DataFrame:
    def to_sortable_hex(value: Column) -> Column:
        return F.lpad(F.hex(value.bitwiseXOR(-(2**63))), _ARRIVAL_DIGITS // 2, "0")

    payload = F.to_json(
        F.struct(
            F.unix_date(utc_day("ts")).alias("day"), *_COUNTED_FIELDS_SCHEMA.names[1:]
        )
    )
    version = F.concat(
        to_sortable_hex(F.unix_micros("arrived_at")),
        to_sortable_hex(F.col("event_id")),
        payload,
    )
    return events.select("order_id", version.alias("version")).dropna()


def _get_order_changes(versions_df: DataFrame) -> DataFrame:
    """Return the current (`now`) and previous (`before`) JSON payload of each changed order."""
    import pyarrow as pa

    def deduplicate_before_shuffle(batches):
        for batch in batches:
            latest = (
                pa.table(batch)
                .group_by("order_id", use_threads=False)
                .aggregate([("version", "max")])
            )
            yield from latest.rename_columns(batch.schema.names).to_batches()

    def get_latest_payload(entries: Column) -> Column:
        return F.substr(F.array_max(entries["version"]), F.lit(_ARRIVAL_DIGITS + 1))

    # In a stream this is the micro-batch start time, which distinguishes this batch's versions from earlier ones.
    batch_timestamp = F.current_timestamp()
    previous_versions = F.filter(
        "seen", lambda entry: entry["batch"] != batch_timestamp
    )
    return (
        versions_df.mapInArrow(deduplicate_before_shuffle, versions_df.schema)
        .withColumn("batch", batch_timestamp)
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("version", "batch")).alias("seen"))
        .select(
            get_latest_payload(F.col("seen")).alias("now"),
            get_latest_payload(previous_versions).alias("before"),
        )
        .filter("NOT now <=> before")
    )


def _compute_count_deltas(changes_df: DataFrame) -> DataFrame:
    sign = F.col("sign")
    return (
        changes_df.selectExpr("stack(2, 1L, now, -1L, before) AS (sign, counted)")
        .withColumn("counted", F.from_json("counted", _COUNTED_FIELDS_SCHEMA))
        .select("sign", "counted.*")
        .filter("day IS NOT NULL")
        .withColumns(
            {
                "utc_day": F.date_from_unix_date("day"),
                "order_count": sign,
                "new_count": F.when(is_new(), sign).otherwise(0),
                "returning_count": F.when(is_returning(), sign).otherwise(0),
            }
        )
    )
