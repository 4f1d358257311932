"""Tests for window grids and backlogs."""

from datetime import timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import T0, TICK, assert_rows, at, iso, payment, transactions
from tillroll.operators.windows import (
    Backlog,
    WindowGrid,
    boundary_differences,
    default_start,
)


@pytest.mark.parametrize(("include_end", "starts"), [(False, [30]), (True, [0, 30])])
def test_boundary_row_assignment_respects_include_end(spark, include_end, starts):
    df = transactions(spark, [payment(at(30)), payment(None)])
    windowed_df = WindowGrid(include_end=include_end).assign(df)
    assert_rows(windowed_df.select("window_start"), zip(map(at, starts)))


def test_grid_extends_before_and_after_origin(spark):
    origin = at(10, milliseconds=123)
    df = transactions(spark, [payment(origin - TICK), payment(origin), payment(at(25))])
    windowed_df = WindowGrid(timedelta(minutes=7), origin).assign(df)
    assert_rows(
        windowed_df.select("window_start"),
        [(origin + timedelta(minutes=offset),) for offset in (-7, 0, 14)],
    )


def test_window_length_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        WindowGrid(timedelta(0))


def test_default_start_is_start_of_previous_utc_hour():
    assert (
        default_start(at(100).astimezone(timezone(timedelta(hours=5, minutes=30))))
        == T0
    )
    assert default_start(at(60)) == T0
    assert Backlog.since(None, at(100)).start == T0


@settings(database=None)
@given(st.integers(-100, 500), st.sampled_from([-1, 0, 1]), st.integers(1, 90))
def test_backlog_includes_all_windows_ending_strictly_before_now(
    minutes, ticks, length
):
    now = at(minutes) + ticks * TICK
    window_ends = [
        at(minute) for minute in range(length, 600, length) if at(minute) < now
    ]
    backlog = Backlog.since(T0, now, timedelta(minutes=length))
    assert (backlog.windows, backlog.end) == (
        len(window_ends),
        max(window_ends, default=T0),
    )


def test_workload_includes_empty_windows(spark):
    timestamps = [T0 - TICK, T0, at(30), at(120) + TICK, None]
    df = transactions(
        spark, [*map(payment, timestamps), payment(at(1), outlet_id=None)]
    )
    backlog = Backlog.since(T0, at(150))
    window_counts = [(3, 1), (1, 1), (0, 0), (0, 0)]
    expected = [
        (i + 1, iso(at(30 * i)), iso(at(30 * i + 30)), *counts)
        for i, counts in enumerate(window_counts)
    ]
    assert_rows(backlog.workload(df), expected)
    assert backlog.activity(df) == (2, at(30))


def test_empty_backlog_excludes_row_on_start_boundary(spark):
    assert Backlog.since(T0, at(30)).activity(transactions(spark, [payment(T0)])) == (
        0,
        None,
    )


def test_only_boundary_rows_cause_count_differences(spark):
    df = transactions(spark, map(payment, [at(29), at(30), at(30) + TICK, at(90)]))
    assert_rows(boundary_differences(df), [(T0, "shop", 1, 2), (at(60), "shop", 0, 1)])
