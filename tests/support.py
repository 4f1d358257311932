"""Helpers for building test tables and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schema import ORDER_EVENT, TRANSACTION
from tillroll.sources import folders
from tillroll.sources.folders import Folder
from tillroll.sources.staging import PENDING_SWAP_FILE
from tillroll.sources.tables import TABLES

T0 = datetime(2024, 1, 31, 11, tzinfo=UTC)
TICK = timedelta(microseconds=1)

_order_numbers = count()


class SimulatedCrashError(Exception):
    """Raised to simulate a process crash."""


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from T0."""
    return T0 + timedelta(minutes=minutes, **timedelta_kwargs)


def iso(ts: datetime) -> str:
    precision = (
        "microseconds"
        if ts.microsecond % 1000
        else "milliseconds" if ts.microsecond else "seconds"
    )
    return ts.isoformat(timespec=precision).replace("+00:00", "Z")


def payment(ts: datetime | None, **overrides: str | None) -> dict:
    """Build a transaction with a unique order ID and non-null defaults, then apply `overrides`."""
    defaults = {
        "outlet_id": "shop",
        "cur": "INR",
        "cha": "ECOM",
        "sloc": "IN",
        "cic": "IN",
        "sty": "RETURNING",
    }
    return (
        {"order_id": f"order-{next(_order_numbers)}", "ts": ts} | defaults | overrides
    )


def make_event(
    event_id: int,
    arrived_at: datetime,
    order_id: str | None,
    ts: datetime | None,
    **overrides,
) -> dict:
    return {"event_id": event_id, "arrived_at": arrived_at} | payment(
        ts, order_id=order_id, **overrides
    )


def create_arrow_table(schema: StructType, data: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in data
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, data: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, data), schema)


def transactions(spark: SparkSession, data: Iterable[dict]) -> DataFrame:
    return create_df(spark, TRANSACTION, data)


def events(spark: SparkSession, data: Iterable[dict]) -> DataFrame:
    return create_df(spark, ORDER_EVENT, data)


def list_data_files(path: str | Path) -> set[Path]:
    return set(Path(path).rglob("part-*"))


@contextmanager
def stop_before_commit(commit_number: int = 1, under: str = "") -> Iterator[None]:
    """Inject and expect a crash just before commit `commit_number`, counting only stores with path prefix `under`."""
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        if (
            name == PENDING_SWAP_FILE
            and folder.path.startswith(under)
            and next(commit_counter) >= commit_number
        ):
            raise SimulatedCrashError("stopped for the test")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Folder, "publish_text", publish_or_crash)
        yield


@contextmanager
def stop_during_swap(after: int) -> Iterator[None]:
    """Inject and expect a crash during a swap, once `after` renames have completed."""
    original_rename = Folder.rename
    rename_counter = count()

    def rename_or_crash(folder: Folder, old: str, new: str) -> None:
        if folder.exists(PENDING_SWAP_FILE) and next(rename_counter) >= after:
            raise SimulatedCrashError("stopped for the test")
        original_rename(folder, old, new)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrashError):
        patch.setattr(Folder, "rename", rename_or_crash)
        yield


@contextmanager
def another_run() -> Iterator[None]:
    """Simulate a separate process by temporarily resetting the registry of written files."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "_WRITTEN", {})
        yield


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's input (`read`) and shuffle write (`shuffled`) row counts."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dicts, converting nested values to tuples and timestamps to UTC."""
    records = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    return [
        {name: _normalise_value(value) for name, value in row.items()}
        for row in records
    ]


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, normalised as in `to_records`."""
    return sorted((tuple(row.values()) for row in to_records(table)), key=_sort_key)


def assert_rows(table: DataFrame | pa.Table, expected: Iterable[dict | tuple]) -> None:
    actual = rows(table)
    expected = sorted(map(_normalise_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        result.column_names == expected.column_names
    ), f"{result.column_names} != {expected.column_names}"
    assert expected.num_rows, "the statement returns nothing, so nothing is checked"
    assert_rows(result, rows(expected))


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalise_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
