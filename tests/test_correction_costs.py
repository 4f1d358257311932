"""Verify that a small event feed does not shuffle the entire store, even with auto-broadcast joins disabled."""

from collections import Counter

import pytest

from tests.support import at, make_event, events, measured, payment, rows, transactions
from tillroll.queries import orders

STORED_COUNT = 5000


@pytest.fixture
def data_dir(spark, tmp_path, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_rows = [
        payment(at(30 * (i % 20)), order_id=str(i)) for i in range(STORED_COUNT)
    ]
    event_rows = [
        make_event(1, at(days=1), "0", at(30)),
        make_event(2, at(days=1), "new", at(60)),
    ]
    transactions(spark, existing_rows).write.parquet(
        str(tmp_path / "transactions.parquet")
    )
    events(spark, event_rows).write.parquet(str(tmp_path / "order_events.parquet"))
    return str(tmp_path)


def run_with_shuffle_count(spark, query, data_dir):
    """Run the query and return its rows and the total shuffle write record count across all stages."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", data_dir)
    try:
        result = rows(query(spark, data_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(data_dir)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return result, sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def test_refresh_shuffles_only_changed_windows(spark, data_dir):
    summaries, shuffled_count = run_with_shuffle_count(
        spark, orders.corrected_window_refresh, data_dir
    )
    assert [count for *_, [(_, count)] in summaries] == [249, 251, 251, *[250] * 17]
    assert 0 < shuffled_count < STORED_COUNT / 3


def test_merge_shuffles_only_orders_in_feed(spark, data_dir):
    merged_rows, shuffled_count = run_with_shuffle_count(
        spark, orders.merge_order_events, data_dir
    )
    assert Counter(outcome for *_, outcome in merged_rows) == {
        "unchanged": STORED_COUNT - 1,
        "updated": 1,
        "inserted": 1,
    }
    assert 0 < shuffled_count < STORED_COUNT / 10


def test_merge_scans_store_once_each_for_copy_compare_rewrite_and_result(
    spark, data_dir
):
    with measured(spark) as metrics:
        assert len(rows(orders.merge_order_events(spark, data_dir))) == STORED_COUNT + 1
    assert STORED_COUNT < metrics["read"] < 4.1 * STORED_COUNT


def test_repair_shuffles_only_windows_with_late_orders(spark, data_dir):
    repaired_rows, shuffled_count = run_with_shuffle_count(
        spark, orders.late_window_repair, data_dir
    )
    assert [(count, late_count) for *_, [(_, count)], late_count in repaired_rows] == [
        (251, 1)
    ]
    assert 0 < shuffled_count < STORED_COUNT / 5
