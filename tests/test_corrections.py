"""Tests for duplicate, corrected and late order events, and for archive deduplication."""

from dataclasses import replace

import pytest

from tests.support import (
    TICK,
    assert_rows,
    at,
    list_data_files,
    make_event,
    events,
    iso,
    payment,
    rows,
    stop_before_commit,
    create_df,
    transactions,
)
from tillroll.operators.orders import deduplicate, lateness_report
from tillroll.operators.shapes import COMBINATION
from tillroll.plans.archive import CleanArchive
from tillroll.plans.corrections import merge_and_refresh, merge_events, repair_windows
from tillroll.plans.stores import summary_store, transaction_store
from tillroll.schema import ARCHIVED_SUMMARY, ORDER_EVENT, TRANSACTION
from tillroll.sources.store import DayStore


def as_order(row):
    return {name: row[name] for name in TRANSACTION.names}


def test_deduplicate_keeps_entire_first_event_and_does_not_group_null_order_ids(spark):
    first_event = make_event(2, at(1), "a", None, cur=None)
    null_id_event = make_event(7, at(), None, at())
    other_null_id_event = make_event(8, at(), None, at())
    event_rows = [
        make_event(1, at(2), "a", at()),
        make_event(3, at(1), "a", at()),
        first_event,
        first_event,
        null_id_event,
        null_id_event,
        other_null_id_event,
    ]
    expected = [
        first_event | {"deliveries": 4},
        null_id_event | {"deliveries": 2},
        other_null_id_event | {"deliveries": 1},
    ]
    assert_rows(deduplicate(events(spark, event_rows)), expected)


def test_order_is_late_only_strictly_after_grace_period(spark):
    arrival_times = [at(30), at(30) + TICK, at(35), at(35) + TICK]
    event_rows = [
        make_event(i, arrived_at, f"order-{i}", at(1))
        for i, arrived_at in enumerate(arrival_times)
    ]
    event_rows += [
        make_event(8, at(), "undated first", None),
        make_event(9, at(99), "undated first", at(1)),
    ]
    assert_rows(
        lateness_report(events(spark, event_rows), [0, 5]),
        [("shop", 0, 4, 3, 0.75), ("shop", 5, 4, 1, 0.25)],
    )


def test_merge_recovers_from_crash_and_is_idempotent(spark, tmp_path):
    store = transaction_store(spark, str(tmp_path / "store"))
    quarantine = DayStore(spark, str(tmp_path / "quarantine"), ORDER_EVENT)
    unmatched_row = payment(at())
    noop_event = make_event(1, at(5), "same", at(), cic=None)
    update_event = make_event(2, at(6), "moved", at(days=3), sloc=None)
    insert_event = make_event(4, at(5), "new", None)
    null_id_event = make_event(5, at(5), None, at())
    store.append(
        transactions(
            spark,
            [unmatched_row, as_order(noop_event), payment(at(), order_id="moved")],
        )
    )
    events_df = events(
        spark,
        [
            noop_event,
            update_event,
            make_event(3, at(5), "moved", at(days=1)),
            insert_event,
            null_id_event,
            null_id_event,
        ],
    )

    with stop_before_commit(under=store.path):
        merge_events(store, events_df, quarantine)
    outcomes = [
        (unmatched_row, "unchanged"),
        (noop_event, "unchanged"),
        (update_event, "updated"),
        (insert_event, "inserted"),
    ]
    assert_rows(
        merge_events(store, events_df, quarantine),
        [as_order(row) | {"outcome": outcome} for row, outcome in outcomes],
    )

    files_before = list_data_files(store.path)
    assert_rows(
        merge_events(store, events_df, quarantine).select("outcome").distinct(),
        [("unchanged",)],
    )
    assert list_data_files(store.path) == files_before
    assert_rows(quarantine.read(), [null_id_event])


@pytest.fixture
def merge(spark, tmp_path):
    """Provide a function that seeds a new store, merges events into it, and returns the result and stored rows."""

    def run_merge(existing_rows, event_rows):
        store = transaction_store(spark, str(tmp_path / "store"))
        store.append(transactions(spark, existing_rows))
        quarantine = DayStore(spark, str(tmp_path / "quarantine"), ORDER_EVENT)
        return merge_events(store, events(spark, event_rows), quarantine), store.read()

    return run_merge


def test_merge_preserves_rows_on_bloom_filter_false_positives(merge, monkeypatch):
    monkeypatch.setattr("tillroll.functions.sieve._MAX_BLOCKS", 1)
    unmatched_rows = [
        payment(ts) for ts in (at(), at(days=1), None) for _ in range(40)
    ] + [payment(at(), order_id=None)] * 2
    insert_events = [make_event(i, at(), f"new-{i}", at(days=1)) for i in range(150)]
    update_events = [
        make_event(150, at(), "dated", None, **dict.fromkeys(TRANSACTION.names[2:])),
        make_event(151, at(), "undated", at()),
    ]
    result_df, stored_df = merge(
        [
            *unmatched_rows,
            payment(at(), order_id="dated"),
            payment(None, order_id="undated"),
        ],
        insert_events + update_events,
    )
    rows_by_outcome = {
        "unchanged": unmatched_rows,
        "inserted": insert_events,
        "updated": update_events,
    }
    assert_rows(
        result_df,
        [
            as_order(row) | {"outcome": outcome}
            for outcome, outcome_rows in rows_by_outcome.items()
            for row in outcome_rows
        ],
    )
    assert_rows(
        stored_df, map(as_order, unmatched_rows + insert_events + update_events)
    )


def test_merge_returns_single_row_for_duplicated_stored_order(merge):
    latest_event = make_event(1, at(), "a", at())
    result_df, stored_df = merge(
        [as_order(latest_event), as_order(latest_event) | {"cur": "EUR"}],
        [latest_event],
    )
    assert_rows(result_df, [as_order(latest_event) | {"outcome": "updated"}])
    assert_rows(stored_df, [as_order(latest_event)])


def test_merge_of_empty_feed_into_empty_store_returns_no_rows(merge):
    assert [rows(df) for df in merge([], [])] == [[], []]


@pytest.mark.parametrize("bring_up_to_date", [repair_windows, merge_and_refresh])
def test_summary_rebuild_reads_only_affected_day_partitions(
    spark, tmp_path, bring_up_to_date
):
    store = transaction_store(spark, str(tmp_path / "store"))
    scanned_files = set()
    store.append(transactions(spark, [payment(at(days=day)) for day in range(5)]))
    partition_files = set(store.read(at(days=2), at(days=2)).inputFiles())

    def summarise(windowed_df, window_length):
        scanned_files.update(
            file for file in windowed_df.inputFiles() if store.path in file
        )
        return COMBINATION.summarise(windowed_df, window_length)

    events_df = events(spark, [make_event(1, at(days=9), "late", at(1, days=2))])
    target = summary_store(spark, str(tmp_path / "target"), COMBINATION)
    bring_up_to_date(
        replace(COMBINATION, summarise=summarise), store, events_df, target
    )
    assert scanned_files == partition_files
    assert_rows(target.read().select("filters.count"), [([2],)])


def make_summary_document(summary_id, **fields):
    return {
        "summary_id": summary_id,
        "outlet_id": None,
        "start_time": iso(at()),
        "end_time": iso(at(30)),
    } | fields


ARCHIVE = [
    make_summary_document(
        1, payment_transactions=[{"currency": None, "channel": "POS"}]
    ),
    make_summary_document(
        2, payment_transactions=[{"currency": None, "channel": "ECOM"}]
    ),
    make_summary_document(3, payment_transactions=[{"currency": "EUR"}]),
    make_summary_document(4, filters=[{"name": "sty:NEW", "count": 9}]),
    make_summary_document(
        5, filters=[{"name": "sty:NEW", "count": 1}, {"name": ",sty:NEW", "count": 2}]
    ),
    make_summary_document(6),
]


def test_archive_rebuild_routes_each_document_to_exactly_one_store(spark, tmp_path):
    clean_archive = CleanArchive.at(spark, str(tmp_path))
    for _ in range(2):
        clean_archive.rebuild(create_df(spark, ARCHIVED_SUMMARY, ARCHIVE))
    assert_rows(
        clean_archive.facets.read().select("summary_id", "paymentTransactions.channel"),
        [(2, ["ECOM"]), (3, [None])],
    )
    assert_rows(
        clean_archive.combinations.read().select("summary_id", "filters"),
        [(5, ARCHIVE[4]["filters"])],
    )
    expected_rejected = [(1, "superseded"), (4, "superseded"), (6, "shapeless")]
    assert_rows(
        clean_archive.set_aside.read().select("summary_id", "reason"), expected_rejected
    )
