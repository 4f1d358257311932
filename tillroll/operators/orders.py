"""Deduplicate an at-least-once feed of order events to one row per order.

Events are ordered by `arrived_at`, then `event_id`. Deduplication uses an aggregate rather than a ranking
window: it combines on the map side, so an order with many retries does not become a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.instants import MINUTE, to_micros, shift_timestamp
from tillroll.functions.sieve import BloomFilter, sieve
from tillroll.operators.windows import HALF_HOURS, WindowGrid
from tillroll.schema import ORDER_EVENT, TRANSACTION

GRACE_MINUTES = (0, 5, 60, 1440)

ORDER_FIELDS = [name for name in TRANSACTION.names if name != "order_id"]


def arrival_sort_struct() -> Column:
    """Return the event's fields, excluding its order id, as a struct that sorts by arrival order."""
    return F.struct("arrived_at", "event_id", *ORDER_FIELDS)


def order_dedup_keys() -> list[Column]:
    """Return deduplication keys that treat each event with a null order id as a separate order."""
    return [
        F.col("order_id"),
        F.when(F.isnull("order_id"), F.col("event_id")).alias("lone_event_id"),
    ]


def deduplicate(events: DataFrame) -> DataFrame:
    """Return the first event of each order, with the order's event count in `deliveries`."""
    return (
        events.groupBy(*order_dedup_keys())
        .agg(
            F.min(arrival_sort_struct()).alias("event"),
            F.count("*").alias("deliveries"),
        )
        .select("order_id", "event.*", "deliveries")
        .select(*ORDER_EVENT.names, "deliveries")
    )


def first_events(events: DataFrame) -> DataFrame:
    """Return the first event for each non-null order id."""
    return _select_event_per_order(events, F.min(arrival_sort_struct()))


def last_events(events: DataFrame) -> DataFrame:
    """Return the last event for each non-null order id."""
    return _select_event_per_order(events, F.max(arrival_sort_struct()))


def _select_event_per_order(events: DataFrame, agg_expr: Column) -> DataFrame:
    keyed_events = events.filter("order_id IS NOT NULL")
    return (
        keyed_events.groupBy("order_id")
        .agg(agg_expr.alias("event"))
        .select("order_id", "event.*")
    )


def detect_order_changes(
    transactions: DataFrame,
    events: DataFrame,
    bloom_filter: BloomFilter | None = None,
    keep_unchanged: bool = False,
) -> DataFrame:
    """Return orders whose last event differs from their `stored` fields, marked 'inserted' or 'updated'.

    `bloom_filter` is an optional prebuilt filter of the events' order ids. With `keep_unchanged`, all other
    transactions that pass it are returned as 'unchanged', and `copies` holds the stored row count per order id.
    """
    candidates = sieve(transactions, bloom_filter or events, ["order_id"]).candidates
    stored_count = F.count("*").over(Window.partitionBy("order_id"))
    stored = candidates.select(
        "order_id",
        F.struct(*ORDER_FIELDS).alias("stored"),
        stored_count.alias("copies"),
    )
    outcome = F.when(F.isnull("stored"), "inserted").when(
        F.col("latest") != F.col("stored"), "updated"
    )
    compared = (
        last_events(events)
        .select("order_id", F.struct(*ORDER_FIELDS).alias("latest"))
        .join(stored, "order_id", "full" if keep_unchanged else "left")
        .withColumn("merged", F.coalesce("latest", "stored"))
        .select(
            "order_id",
            "merged.*",
            "stored",
            outcome.otherwise("unchanged").alias("outcome"),
            "copies",
        )
    )
    return (
        compared
        if keep_unchanged
        else compared.filter("outcome != 'unchanged'").drop("copies")
    )


def correction_report(events: DataFrame, grid: WindowGrid = HALF_HOURS) -> DataFrame:
    """Count orders per outlet and field whose value was filled, cleared or changed from first to last event.

    An order is attributed to the outlet of its first event. A timestamp counts as changed only if its window does.
    """

    def classify_change(field: str) -> Column:
        values = [F.col(event)[field] for event in ("first", "last")]
        old, new = (
            (grid.start_of(value) for value in values) if field == "ts" else values
        )
        change = (
            F.when(old.eqNullSafe(new), None)
            .when(old.isNull(), "filled")
            .when(new.isNull(), "cleared")
        )
        return F.struct(
            F.lit(field).alias("field"), change.otherwise("changed").alias("change")
        )

    return (
        events.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min(arrival_sort_struct()).alias("first"),
            F.max(arrival_sort_struct()).alias("last"),
        )
        .select(
            "first.outlet_id", F.inline(F.array(*map(classify_change, ORDER_FIELDS)))
        )
        .groupBy("outlet_id", "field")
        .agg(
            F.count("*").alias("order_count"),
            *(
                F.count_if(F.col("change") == change).alias(change)
                for change in ("filled", "cleared", "changed")
            ),
        )
    )


def find_late_orders(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the first event of each order missing from the stored transactions, if it has a timestamp."""
    timestamped_orders = first_events(events).filter("ts IS NOT NULL")
    candidates = sieve(transactions.select("order_id"), events, ["order_id"]).candidates
    return timestamped_orders.join(candidates, "order_id", "left_anti").select(
        *TRANSACTION.names
    )


def lateness_report(
    events: DataFrame,
    grace_minutes: Sequence[int] = GRACE_MINUTES,
    grid: WindowGrid = HALF_HOURS,
) -> DataFrame:
    """Count orders that arrive after their window's end plus a grace period, per outlet and grace period."""
    lateness_micros = F.unix_micros("arrived_at") - F.unix_micros(
        shift_timestamp(grid.start_of(), grid.length)
    )
    late_counts = (
        F.struct(
            F.lit(minutes).alias("grace_minutes"),
            F.count_if(lateness_micros > to_micros(minutes * MINUTE)).alias(
                "late_count"
            ),
        )
        for minutes in grace_minutes
    )
    return (
        first_events(events)
        .filter("ts IS NOT NULL")
        .groupBy("outlet_id")
        .agg(F.count("*").alias("order_count"), F.array(*late_counts).alias("graces"))
        .select("outlet_id", "order_count", F.inline("graces"))
        .select("outlet_id", "grace_minutes", "order_count", "late_count")
        .withColumn("late_share", F.col("late_count") / F.col("order_count"))
    )
