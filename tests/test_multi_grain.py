"""Tests for multi-grain facet counts: shuffle volume, edge-case rows and month boundaries."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import assert_rows, at, measured, payment, transactions
from tillroll.operators.facets import CHANNEL_KEYS, multi_grain_counts
from tillroll.schema import FACETS
from tillroll.sources.scratch import materialise


def reference_counts(payments):
    counts = Counter()
    for row in (row for row in payments if row["ts"]):
        half_hour = row["ts"].replace(minute=row["ts"].minute // 30 * 30)
        day = half_hour.replace(hour=0, minute=0)
        period_starts = {
            "half_hour": half_hour,
            "day": day,
            "week": day - timedelta(day.weekday()),
        }
        for period in (period_starts | {"month": day.replace(day=1)}).items():
            keys = (*period, *(row[key] for key in CHANNEL_KEYS))
            counts.update(
                (*keys, facet, row[facet]) for facet in FACETS if row[facet] is not None
            )
    return [(*keys, count) for keys, count in counts.items()]


def test_transactions_are_not_shuffled_once_per_facet(spark):
    payments = [payment(at(30 * i)) for i in range(500)]
    with measured(spark) as metrics:
        assert_rows(
            multi_grain_counts(transactions(spark, payments)),
            reference_counts(payments),
        )
    assert 0 < metrics["shuffled"] < 2.2 * len(payments)


@pytest.mark.parametrize(
    "bytes_per_task", [1 << 20, 1 << 10], ids=["small input", "large input"]
)
def test_week_spanning_two_months_is_counted_once(spark, monkeypatch, bytes_per_task):
    monkeypatch.setattr("tillroll.functions.tasks.INPUT_BYTES_PER_TASK", bytes_per_task)
    start_times = [
        datetime(1969, 12, 20, tzinfo=UTC),
        datetime(2024, 2, 20, tzinfo=UTC),
    ]
    payments = [
        payment(start + timedelta(hours=11 * step))
        for start in start_times
        for step in range(110)
    ]
    assert_rows(
        multi_grain_counts(materialise(transactions(spark, payments))),
        reference_counts(payments),
    )


def test_counts_handle_nulls_empty_strings_and_duplicates(spark):
    # These payments and their malformed codes are synthetic test data.
    duplicate = payment(at(), sloc="")
    null_key_row = payment(
        at(), order_id=None, outlet_id=None, cur=None, cha=None, cic=None
    )
    payments = [
        duplicate,
        duplicate,
        null_key_row,
        payment(at(1), cic="in "),
        payment(None),
        payment(at(), **dict.fromkeys(FACETS)),
    ]
    assert_rows(
        multi_grain_counts(transactions(spark, payments)), reference_counts(payments)
    )
    assert_rows(multi_grain_counts(transactions(spark, [])), [])
