"""Tests for the streaming jobs across micro-batches, with injected failures and restarts."""

import json
from collections import Counter
from datetime import timedelta
from itertools import chain, count, pairwise
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tests.support import (
    TICK,
    create_arrow_table,
    assert_rows,
    at,
    list_data_files,
    make_event,
    iso,
    payment,
    rows,
    stop_before_commit,
    transactions,
)
from tillroll.operators.shapes import COMBINATION
from tillroll.plans.ingest import DocumentTables
from tillroll.plans.stores import summary_store
from tillroll.schema import ORDER_EVENT
from tillroll.sources.exports import ExportFolder
from tillroll.sources.scratch import new_scratch_folder
from tillroll.sources.store import DayStore
from tillroll.streaming import counters, ingest, rollups, silence
from tillroll.streaming.replay import replay_in_order
from tillroll.streaming.runner import await_all, read_landing_stream, start_stream


class EventFeed:
    """A landing directory for order events and the checkpoint directory of the job that reads it."""

    def __init__(self, spark, path):
        self.path = path
        self.landing = path / "landing"
        self.progress = str(path / "progress")
        self.landing.mkdir()
        self.stream = read_landing_stream(spark, str(self.landing), ORDER_EVENT)
        self._deliveries = count()

    def deliver(self, *events):
        staging_file = self.path / "draft"
        pq.write_table(create_arrow_table(ORDER_EVENT, events), staging_file)
        staging_file.rename(self.landing / f"{next(self._deliveries)}.parquet")

    def forget_last_batch(self):
        """Simulate a crash after the job wrote its output but before Spark committed the batch."""
        for commits_dir in (self.path / "progress").rglob("commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()


@pytest.fixture
def feed(spark, tmp_path, session_settings):
    session_settings({"spark.sql.shuffle.partitions": "2"})
    return EventFeed(spark, tmp_path)


def test_window_is_emitted_once_on_close(spark, tmp_path, feed):
    target = summary_store(spark, str(tmp_path / "target"), COMBINATION)
    rejected_store = rollups.open_rejected_store(spark, str(tmp_path / "refused"))

    def run():
        queries = rollups.start_rollup(
            COMBINATION, feed.stream, target, rejected_store, feed.progress
        )
        await_all(queries)
        return queries[0].lastProgress

    feed.deliver(
        make_event(2, at(6), "a", at(5), cur="USD"),
        make_event(1, at(6), "a", at(5)),
        make_event(3, at(7), "x", at(days=9)),
    )
    feed.deliver(
        make_event(4, at(8), None, at(8)),
        make_event(5, at(9), "y", None),
        make_event(6, at(89), "b", at(89)),
    )
    run()
    assert target.read().isEmpty()

    on_time_event = make_event(7, at(89.5), "c", at(29.5) + TICK)
    late_event = make_event(8, at(89.5), "z", at(29.5))
    feed.deliver(
        on_time_event,
        late_event,
        make_event(9, at(89.5), "a", at(29.9), cur="EUR"),
        make_event(10, at(90), "d", at(90)),
    )
    with stop_before_commit(under=target.path):
        run()
    run()
    feed.forget_last_batch()
    progress = run()

    label = "cha:ECOM,cur:INR,sloc:IN,sty:RETURNING,cic:IN"
    assert_rows(target.read(), [("shop", iso(at()), iso(at(30)), [(label, 2)])])
    expected_reasons = [(3, "early"), (4, "no_order_id"), (5, "undated"), (8, "late")]
    assert_rows(rejected_store.read().select("event_id", "reason"), expected_reasons)
    assert progress.stateOperators[0].numRowsTotal == 2


def test_orders_are_deduplicated_across_restarts(spark, tmp_path, feed):
    store = DayStore(spark, str(tmp_path / "store"), ORDER_EVENT, "ts")

    def run():
        await_all([ingest.start_order_deduplication(feed.stream, store, feed.progress)])

    first_event = make_event(1, at(), "a", None)
    null_key_event = make_event(3, at(), None, at())
    feed.deliver(
        make_event(2, at(), "a", at()), first_event, first_event, null_key_event
    )
    run()
    later_events = [
        make_event(5, at(days=400), "b", at(days=-400)),
        make_event(6, at(days=400), None, at()),
    ]
    feed.deliver(
        *later_events, make_event(4, at(days=400), "a", at(days=400)), null_key_event
    )
    with stop_before_commit():
        run()
    run()
    feed.forget_last_batch()
    feed.deliver(make_event(7, at(days=401), "b", at()))
    run()
    run()
    assert_rows(store.read(), [first_event, null_key_event, *later_events])


def test_export_lines_are_ingested_exactly_once(spark, tmp_path, feed):
    tables = DocumentTables.at(spark, str(tmp_path / "tables"))

    def run():
        await_all(
            [
                ingest.start_document_ingest(
                    ExportFolder(spark, str(feed.landing)), tables, feed.progress
                )
            ]
        )

    valid_line = json.dumps({"_id": "a", "_ts": iso(at())})
    # The truncated line is synthetic test data.
    (feed.landing / "monday").write_text(f'{valid_line}\n\n{{"_id":\n{valid_line}\n')
    with stop_before_commit(under=tables.quarantine.path):
        run()
    run()
    (feed.landing / "tuesday").write_text("{}\n")
    run()
    monday_uri, tuesday_uri = (
        f"file:{feed.landing}/{name}" for name in ("monday", "tuesday")
    )
    assert_rows(
        tables.account(),
        [(monday_uri, 4, 2, 2, at(), at()), (tuesday_uri, 1, 0, 1, None, None)],
    )
    assert_rows(
        tables.quarantine.read().select("line_id", "body"),
        [(2, ""), (3, '{"_id":'), (1, "{}")],
    )


def test_correction_regroups_order_and_removes_empty_group(spark, tmp_path, feed):
    count_store = counters.daily_count_store(spark, str(tmp_path / "counts"))

    def run():
        await_all(
            [counters.start_corrected_counts(feed.stream, count_store, feed.progress)]
        )
        return count_store.read().drop("cur", "cha")

    today, tomorrow = at().date(), at(days=1).date()
    feed.deliver(
        make_event(1, at(5), "a", at()),
        make_event(2, at(5), "b", at()),
        make_event(3, at(5), "c", at(), outlet_id=None),
    )
    assert_rows(run(), [(today, "shop", 2, 0, 2), (today, None, 1, 0, 1)])

    stale_event = make_event(6, at(4), "b", at(days=5))
    feed.deliver(
        make_event(4, at(6), "a", at(days=1), sty="NEW"),
        make_event(5, at(6), "c", None),
        stale_event,
    )
    with stop_before_commit(under=count_store.path):
        run()
    run()
    feed.forget_last_batch()
    assert_rows(run(), [(today, "shop", 1, 0, 1), (tomorrow, "shop", 1, 1, 0)])


def test_repeated_corrections_are_tracked_without_python_state_operator(
    spark, tmp_path, feed
):
    count_store = counters.daily_count_store(spark, str(tmp_path / "counts"))
    retries = [make_event(event_id, at(5), "a", at()) for event_id in range(300)]
    batches = [
        (retries, "INR"),
        (
            [
                make_event(301, at(7), "a", at(), cur="USD"),
                make_event(300, at(7), "a", at(), cur="EUR"),
            ],
            "USD",
        ),
        ([*retries, make_event(302, at(6), "a", at(), cur="EUR")], "USD"),
        ([make_event(303, at(8), "a", at())], "INR"),
    ]
    for events, expected_currency in batches:
        feed.deliver(*events)
        await_all(
            [
                query := counters.start_corrected_counts(
                    feed.stream, count_store, feed.progress
                )
            ]
        )
        assert_rows(
            count_store.read().select("cur", "order_count"), [(expected_currency, 1)]
        )
        assert [state.operatorName for state in query.lastProgress.stateOperators] == [
            "stateStoreSave"
        ]


def test_row_is_counted_once_in_four_sliding_windows_regardless_of_age(
    spark, tmp_path, feed
):
    volume_store = counters.sliding_volume_store(spark, str(tmp_path / "volumes"))

    def run():
        await_all(
            [counters.start_sliding_volume(feed.stream, volume_store, feed.progress)]
        )
        return volume_store.read()

    feed.deliver(payment(at(30), sty="NEW"), payment(None))
    assert run().count() == 4
    feed.deliver(payment(at(30) - TICK, cic="US"))
    run()
    feed.forget_last_batch()
    counts = {
        -90: (1, 0, 1),
        -60: (2, 1, 1),
        -30: (2, 1, 1),
        0: (2, 1, 1),
        30: (1, 1, 0),
    }
    assert_rows(
        run(),
        [
            (at(start), at(start + 120), "shop", *values)
            for start, values in counts.items()
        ],
    )


@pytest.mark.parametrize(
    ("open_table", "start"),
    [
        (counters.daily_count_store, counters.start_corrected_counts),
        (counters.sliding_volume_store, counters.start_sliding_volume),
    ],
    ids=["corrected counts", "sliding volume"],
)
def test_small_batch_cost_is_independent_of_history_size(
    spark, tmp_path, feed, open_table, start
):
    table = open_table(spark, str(tmp_path / "table"))
    event_ids = count()

    def count_rows_per_file():
        readable_files = (
            file
            for file in list_data_files(tmp_path)
            if file.read_bytes() != b"unreadable"
        )
        return Counter(
            {file: pq.read_metadata(file).num_rows for file in readable_files}
        )

    def run(*minutes):
        """Run a batch and return its row counts: input, updated in state, replaced in any file, and written."""
        before = count_rows_per_file()
        feed.deliver(
            *(
                make_event(event_id := next(event_ids), at(), str(event_id), at(minute))
                for minute in minutes
            )
        )
        await_all([query := start(feed.stream, table, feed.progress)])
        after = count_rows_per_file()
        progress = query.lastProgress
        updated_count = sum(state.numRowsUpdated for state in progress.stateOperators)
        return (
            progress.numInputRows,
            updated_count,
            (before - after).total(),
            (after - before).total(),
        )

    history_minutes = [*range(-200, 200, 2)]
    run(*history_minutes)
    baseline_metrics = run(1)
    run(
        *(
            minute + 720 * half_days
            for minute in history_minutes
            for half_days in range(19)
        )
    )
    # Deliberately corrupt the later day partitions so that any batch reading them fails.
    for uri in table.read(at(days=1)).inputFiles():
        Path(urlsplit(uri).path).write_bytes(b"unreadable")
    assert run(1) == baseline_metrics
    assert 0 < baseline_metrics[-1] <= 8


def test_backlog_is_split_into_batches_of_configured_size(spark, feed):
    for event_id in range(3):
        feed.deliver(make_event(event_id, at(), "a", at()))
    stream = read_landing_stream(spark, str(feed.landing), ORDER_EVENT, batch_bytes=1)
    batch_sizes = []
    await_all(
        [
            start_stream(
                stream,
                lambda batch_df, _: batch_sizes.append(batch_df.count()),
                feed.progress,
            )
        ]
    )
    assert batch_sizes == [1, 1, 1]


def test_alert_opens_during_inactivity_and_closes_when_activity_resumes(
    spark, tmp_path, feed
):
    alert_store = silence.open_inactivity_alert_store(spark, str(tmp_path / "alerts"))

    def run():
        await_all(
            [silence.start_inactivity_alerts(feed.stream, alert_store, feed.progress)]
        )
        return alert_store.read()

    def make_outlet_event(outlet, arrival_time):
        return make_event(0, arrival_time, None, None, outlet_id=outlet)

    feed.deliver(
        make_outlet_event("shop", at()),
        make_outlet_event("kiosk", at()),
        make_outlet_event("kiosk", at(hours=6)),
    )
    assert run().isEmpty()
    feed.deliver(make_outlet_event(None, at(hours=6) + TICK))
    assert_rows(run(), [("shop", at(), None)])
    feed.deliver(make_outlet_event("shop", at(hours=13)))
    with stop_before_commit(under=feed.progress):
        run()
    assert_rows(run(), [("shop", at(), at(hours=13)), ("kiosk", at(hours=6), None)])


def test_replay_delivers_every_row_once_in_order(spark):
    timestamps = [
        None,
        at(days=-9000),
        *(at(minute // 2) for minute in range(500)),
        at(days=9000),
    ]
    source_df = transactions(spark, map(payment, timestamps))
    checkpoint_path = new_scratch_folder(spark, "progress").path
    batches = []
    for stream in replay_in_order(source_df, "ts", size=120):
        await_all(
            [
                start_stream(
                    stream,
                    lambda batch_df, _: batches.append(rows(batch_df)),
                    checkpoint_path,
                )
            ]
        )
    assert len(batches) == 5
    assert_rows(source_df, chain.from_iterable(batches))
    batch_timestamps = [[ts for _, ts, *_ in batch if ts] for batch in batches]
    assert all(
        max(earlier) < min(later) for earlier, later in pairwise(batch_timestamps)
    )


def test_running_stream_picks_up_files_and_preserves_session_config(
    spark, tmp_path, feed, session_settings
):
    session_settings({"spark.sql.shuffle.partitions": "999"})
    store = DayStore(spark, str(tmp_path / "store"), ORDER_EVENT)
    batch_ids = []

    def write_batch(batch_df, batch_id):
        batch_ids.append(batch_id)
        store.append(batch_df, batch_id)

    query = start_stream(
        feed.stream, write_batch, feed.progress, every=timedelta(milliseconds=100)
    )
    try:
        for event_id in range(2):
            feed.deliver(make_event(event_id, at(), "a", at()))
            query.processAllAvailable()
    finally:
        query.stop()
    assert batch_ids == [(query.id, 0), (query.id, 1)]
    assert store.read().count() == 2
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == "999"
