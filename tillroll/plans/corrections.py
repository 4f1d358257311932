"""Apply late-arriving order events to stored transactions and summaries.

Summaries are recomputed from the affected day partitions only. Windows that start at or before `purged_through`
(by default the store's last purge cutoff) keep their summaries, because their source rows are no longer complete.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.instants import timestamp_literal
from tillroll.functions.joins import null_safe_join
from tillroll.functions.sieve import build_bloom_filter, sieve
from tillroll.operators.orders import find_late_orders, detect_order_changes
from tillroll.operators.shapes import SummaryShape
from tillroll.operators.windows import HALF_HOURS, WindowGrid, summary_header
from tillroll.sources.scratch import materialise
from tillroll.sources.store import DayStore, BloomFilteredExtract

_OUTLET_WINDOW_KEYS = ("window_start", "outlet_id")


def merge_events(store: DayStore, events: DataFrame, quarantine: DayStore) -> DataFrame:
    """Upsert each order's latest event, and return the merged rows with each order's `outcome`.

    Only day partitions with a changed order are rewritten, including the old partition of an order that moved to
    another day. Events without an order id are quarantined. Stored rows that may match the events are looked up
    once and reused for the comparison, the rewrite and the result.
    """
    quarantine.upsert(events.filter("order_id IS NULL").distinct(), ["event_id"])
    bloom_filter = build_bloom_filter(
        events.select(
            F.col("order_id").cast(store.schema["order_id"].dataType)
        ).dropna()
    )
    bloom_filter = bloom_filter._replace(words=materialise(bloom_filter.words))
    diff_df = materialise(
        detect_order_changes(store.read(), events, bloom_filter, keep_unchanged=True),
        split_by="outcome",
    )
    changes = diff_df.filter("outcome != 'unchanged'")
    matched_df = diff_df.filter("outcome != 'inserted'").select("order_id", "stored.*")
    _apply_changes(
        changes, store, BloomFilteredExtract(matched_df, bloom_filter, ["order_id"])
    )

    candidates_df, unmatched_df = sieve(store.read(), bloom_filter, ["order_id"])
    if changes.filter("copies > 1").count():
        # Duplicate stored rows of an order affect each other, so their final state must be read back from the store.
        outcomes_df = candidates_df.join(
            changes.select("order_id", "outcome"), "order_id", "left"
        )
    else:
        outcomes_df = diff_df.drop("stored", "copies")
    return outcomes_df.unionByName(unmatched_df, allowMissingColumns=True).fillna(
        {"outcome": "unchanged"}
    )


def merge_and_refresh(
    shape: SummaryShape,
    store: DayStore,
    events: DataFrame,
    target: DayStore,
    grid: WindowGrid = HALF_HOURS,
    purged_through: datetime | None = None,
) -> None:
    """Upsert each order's latest event, and recompute the old and new outlet windows of changed orders.

    Summaries of windows that become empty are deleted. The target is written first: if the job fails before
    the store is updated, a retry detects the same changed orders and recomputes the same windows.
    """
    purged_through = purged_through or store.purged_through()
    changes = materialise(detect_order_changes(store.read(), events))
    old_and_new_keys = changes.select("ts", "outlet_id").union(
        changes.select("stored.ts", "stored.outlet_id")
    )
    affected_windows = materialise(
        _filter_unpurged_windows(old_and_new_keys, grid, purged_through)
        .select(*_OUTLET_WINDOW_KEYS)
        .distinct()
    )
    upserts_df = _filter_unpurged_windows(
        changes.select(store.schema.names), grid, purged_through
    )
    # Drop superseded orders first, so that the remaining rows can be shuffled without their order ids.
    candidates_df, unmatched_df = sieve(
        _read_candidate_rows(affected_windows, store, grid),
        _superseded_keys(changes),
        ["order_id"],
    )
    retained_df = unmatched_df.unionByName(
        candidates_df.join(_superseded_keys(changes), "order_id", "left_anti")
    )
    merged_df = null_safe_join(
        retained_df, affected_windows, _OUTLET_WINDOW_KEYS, "left_semi"
    ).unionByName(upserts_df)
    target.replace_matching(
        shape.summarise(merged_df, grid.length),
        affected_windows.select(*summary_header(grid.length)),
    )
    _apply_changes(changes, store)


def repair_windows(
    shape: SummaryShape,
    store: DayStore,
    events: DataFrame,
    target: DayStore,
    grid: WindowGrid = HALF_HOURS,
    purged_through: datetime | None = None,
) -> DataFrame:
    """Recompute the outlet windows that contain late orders, and return their summaries with a `late_count`.

    Summaries are recomputed from the source rows rather than incremented, so the repair is idempotent.
    """
    purged_through = purged_through or store.purged_through()
    late_df = materialise(
        _filter_unpurged_windows(
            find_late_orders(store.read(), events), grid, purged_through
        )
    )
    affected_windows = materialise(
        late_df.groupBy(*_OUTLET_WINDOW_KEYS).agg(F.count("*").alias("late_count"))
    )
    on_time_df = null_safe_join(
        _read_candidate_rows(affected_windows, store, grid),
        affected_windows,
        _OUTLET_WINDOW_KEYS,
        "left_semi",
    )
    summary_key = ["startTime", "outletId"]
    target.upsert(
        shape.summarise(on_time_df.unionByName(late_df), grid.length), summary_key
    )
    late_counts = affected_windows.select(
        *summary_header(grid.length), "late_count"
    ).drop("endTime")
    return null_safe_join(
        target.read_around(late_df.select("window_start"), grid.length),
        late_counts,
        summary_key,
    )


def _read_candidate_rows(
    outlet_windows: DataFrame, store: DayStore, grid: WindowGrid
) -> DataFrame:
    """Read all stored rows in the given outlet windows. The result may include Bloom filter false positives."""
    stored_df = store.read_around(outlet_windows.select("window_start"), grid.length)
    return sieve(grid.assign(stored_df), outlet_windows, _OUTLET_WINDOW_KEYS).candidates


def _filter_unpurged_windows(
    df: DataFrame, grid: WindowGrid, purged_through: datetime | None
) -> DataFrame:
    windowed_df = grid.assign(df)
    return (
        windowed_df.filter(F.col("window_start") > timestamp_literal(purged_through))
        if purged_through
        else windowed_df
    )


def _superseded_keys(changes: DataFrame) -> DataFrame:
    return changes.filter("outcome = 'updated'").select("order_id", "stored.ts")


def _apply_changes(
    changes: DataFrame, store: DayStore, extract: BloomFilteredExtract | None = None
) -> None:
    store.replace_matching(changes, _superseded_keys(changes), extract)
