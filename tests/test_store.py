"""Tests for day-partitioned stores.

Stores are plain tables that recover from interrupted writes, access only the relevant partitions and
delete only files created by the current run.
"""

import re
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import (
    TICK,
    another_run,
    assert_rows,
    at,
    list_data_files,
    payment,
    get_executed_plan,
    rows,
    stop_before_commit,
    stop_during_swap,
    create_df,
    transactions,
)
from tillroll.operators.shapes import FACET
from tillroll.plans.stores import summary_store, transaction_store
from tillroll.schema import DATE, LONG, STRING, build_schema
from tillroll.sources.folders import Folder
from tillroll.sources.scratch import materialise, new_scratch_folder
from tillroll.sources.store import FILE_FORMATS, MicroBatch, DayStore


@pytest.fixture
def store(spark, tmp_path):
    return transaction_store(spark, str(tmp_path / "store"))


def append_payments(store, payments):
    store.append(transactions(store.spark, payments))


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_rows_round_trip(spark, tmp_path, file_format):
    timestamps = [at(microseconds=1), None, datetime(1960, 5, 1, tzinfo=UTC)]
    source_df = transactions(
        spark,
        [payment(ts, cur="", cha=None, sloc='é"\n', cic=None) for ts in timestamps],
    )
    flat_path = str(tmp_path / "flat")
    nested_path = str(tmp_path / "nested")
    transaction_store(spark, flat_path, file_format).append(source_df)
    summary_store(spark, nested_path, FACET, file_format).append(
        FACET.rollup(source_df)
    )
    assert_rows(DayStore.open(spark, flat_path).read(), rows(source_df))
    assert_rows(DayStore.open(spark, nested_path).read(), rows(FACET.rollup(source_df)))


def test_empty_append_writes_no_files(store):
    assert not store.exists()
    append_payments(store, [])
    assert store.exists()
    assert store.read().isEmpty()
    assert not [path for path in Path(store.path).rglob("*") if path.is_file()]


def test_time_range_read_prunes_partitions(store):
    expected = [payment(at(days=1)), payment(at(days=2))]
    append_payments(
        store,
        [
            *expected,
            payment(at(days=1) - TICK),
            payment(at()),
            payment(at(days=3)),
            payment(None),
        ],
    )
    result = store.read(at(days=1), at(days=2))
    assert_rows(result, expected)
    assert len(result.inputFiles()) == 2
    assert re.search(r"PartitionFilters: \[[^]]*epoch_day", get_executed_plan(result))


def test_upsert_moves_rows_between_partitions_without_rewriting_others(spark, store):
    moved_row = payment(at())
    same_day_row = payment(at(1))
    null_ts_row = payment(None)
    other_day_row = payment(at(days=9))
    append_payments(store, [moved_row, same_day_row, null_ts_row, other_day_row])
    other_day_files = store.read(at(days=9)).inputFiles()
    changes = [moved_row | {"ts": at(days=2)}, null_ts_row | {"ts": at(days=3)}]
    store.upsert(transactions(spark, changes), ["order_id"])
    assert_rows(store.read(), [*changes, same_day_row, other_day_row])
    assert store.read(at(days=9)).inputFiles() == other_day_files


def test_replace_range_end_is_exclusive(spark, store):
    out_of_range_rows = [payment(at() - TICK), payment(at(days=2)), payment(None)]
    append_payments(store, [*out_of_range_rows, payment(at()), payment(at(days=1))])
    new_row = payment(at(5))
    assert store.replace_range(transactions(spark, [new_row]), at(), at(days=2)) == 1
    assert_rows(store.read(), [*out_of_range_rows, new_row])


def test_add_counts_is_idempotent_per_batch_and_drops_zero_totals(spark, tmp_path):
    schema = build_schema(day=DATE, key=STRING, total=LONG)
    day = at().date()
    next_day = at(days=1).date()
    count_store = DayStore(spark, str(tmp_path), schema, "day")
    first_batch = [(day, None, 1), (day, None, 1), (day, "gone", 3)]
    second_batch = [(day, None, 5), (day, "gone", -3), (next_day, "new", 1)]
    for batch_id, deltas in [
        (0, first_batch),
        (1, second_batch),
        (1, second_batch),
        (0, first_batch),
    ]:
        count_store.add_counts(
            create_df(spark, schema, deltas),
            ["day", "key"],
            MicroBatch("stream", batch_id),
        )
    assert_rows(count_store.read(), [(day, None, 7), (next_day, "new", 1)])
    assert not count_store.has(MicroBatch("another stream", 0))


def test_purge_includes_cutoff_and_physically_deletes_expired_rows(spark, store):
    retained_rows = [payment(at() + TICK), payment(None), payment(at(days=9000))]
    append_payments(store, [*retained_rows, payment(at()), payment(at(days=-30_000))])
    assert DayStore.open(spark, store.path).delete_through(at()) == 2
    assert_rows(store.read(), retained_rows)
    assert_rows(
        spark.read.parquet(*map(str, list_data_files(store.path))), retained_rows
    )
    files = list_data_files(store.path)
    assert store.delete_through(at()) == 0
    assert (list_data_files(store.path), store.leftovers(), store.purged_through()) == (
        files,
        {},
        at(),
    )


def test_interrupted_purge_loses_no_data_and_completes_on_retry(spark, store):
    expired_row = payment(at())
    retained_row = payment(at(1))
    append_payments(store, [expired_row, retained_row])
    with stop_before_commit():
        store.delete_through(at())
    reopened_store = DayStore.open(spark, store.path)
    assert_rows(reopened_store.read(), [expired_row, retained_row])
    assert reopened_store.delete_through(at()) == 1
    assert_rows(reopened_store.read(), [retained_row])


@pytest.mark.parametrize("renames", range(5))
def test_plain_parquet_read_is_consistent_after_interrupted_batch_is_replayed(
    spark, store, renames
):
    moved_row = payment(at())
    unchanged_rows = [payment(at(1)), payment(at(days=1)), payment(None)]
    changes = [moved_row | {"ts": at(days=1)}, payment(at(days=2))]
    with another_run():
        append_payments(store, [moved_row, *unchanged_rows])
        with stop_during_swap(after=renames):
            store.upsert(
                transactions(spark, changes), ["order_id"], MicroBatch("stream", 0)
            )
    DayStore.open(spark, store.path).append(
        transactions(spark, changes), MicroBatch("stream", 0)
    )
    assert_rows(
        spark.read.parquet(store.path).drop("epoch_day"), [*changes, *unchanged_rows]
    )


def test_files_per_day_sets_file_count_when_aqe_is_disabled(
    spark, store, session_settings
):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    store.append(
        transactions(spark, [payment(at(days=i % 3)) for i in range(90)]),
        files_per_day=1,
    )
    assert len(list_data_files(store.path)) == 3


def test_plain_files_are_not_mistaken_for_an_empty_store(spark, store):
    transactions(spark, [payment(at())]).write.parquet(store.path)
    with pytest.raises(ValueError, match="no store"):
        store.read()


def test_files_from_previous_runs_are_reported_but_never_deleted(spark, store):
    retained_row = payment(at(days=1))
    with another_run():
        append_payments(store, [payment(at()), payment(at(-1)), retained_row])
    files_before = {file.name for file in list_data_files(store.path)}
    append_payments(store, [payment(at(days=-1))])
    assert store.delete_through(at()) == 3
    assert {file.name for file in list_data_files(store.path)} == files_before
    [(folder, count)] = store.leftovers().items()
    assert count == spark.read.parquet(folder).count() == 2
    assert_rows(spark.read.parquet(store.path).drop("epoch_day"), [retained_row])


def test_rejects_schema_mismatch_and_unknown_file_format(spark, store):
    append_payments(store, [payment(at())])
    with pytest.raises(ValueError, match="holds"):
        summary_store(spark, store.path, FACET).read()
    with pytest.raises(ValueError, match="unknown file format"):
        transaction_store(spark, store.path, "csv")


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first"


def test_folder_preserves_paths_not_created_by_current_run(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    spark.range(1).write.parquet(folder / "shared")
    folder.note_written("shared")
    (tmp_path / "shared" / "theirs").write_text("")
    (tmp_path / "theirs").mkdir()
    paths_before = set(tmp_path.rglob("*"))
    for name in ("theirs", "shared/theirs", "shared", ""):
        folder.erase_if_own(name)
    assert set(tmp_path.rglob("*")) == paths_before


def test_materialise_writes_to_checkpoint_dir(spark):
    result = materialise(spark.range(3))
    assert result.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in result.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(session, "test")


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = Mock()
    context = session.sparkContext
    session.conf.get.return_value = context.getCheckpointDir.return_value = None
    context.master = "local[2]"
    context.setCheckpointDir = lambda path: context.getCheckpointDir.configure_mock(
        return_value=path
    )
    first_dir, second_dir = (
        Path(new_scratch_folder(session, "test").path) for _ in range(2)
    )
    assert first_dir != second_dir
    assert [first_dir.parent] == [second_dir.parent] == list(tmp_path.iterdir())
