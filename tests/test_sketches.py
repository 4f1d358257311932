"""Tests that sketch estimates stay within their error bounds on sample data and on generated, skewed data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import TICK, at, make_event, events, rows, transactions
from tillroll.operators import sketches
from tillroll.queries.estimates import approx_distinct_orders
from tillroll.schema import DIMENSIONS, FACETS
from tillroll.sources.tables import read_table


@pytest.fixture(params=["sample", "generated"])
def feed(request, spark, sample_dir):
    if request.param == "sample":
        return read_table(spark, sample_dir, "order_events")
    return spark.range(60_000, numPartitions=3).selectExpr(
        "id AS event_id",
        "timestamp_seconds(id * 10) AS arrived_at",
        "if(id % 3 = 1, '', string(id % 40000)) AS order_id",
        "timestamp_seconds(id * 10 - hash(id) % 5000) AS ts",
        "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN string(int(sqrt(id % 9973))) ELSE string(id) END AS outlet_id",
        *(f"nullif(string(id % 2), '0') AS {dimension}" for dimension in DIMENSIONS),
    )


def assert_distinct_counts(result, values_by_key):
    """Assert that row counts are exact and distinct count estimates are within 5% for each key.

    `result` has the grouping keys, a row count and an estimate; `values_by_key` lists each key's input values.
    """
    estimates = {
        tuple(key): (count, estimate) for *key, count, estimate in rows(result)
    }
    assert {key: count for key, (count, _) in estimates.items()} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for key, (_, estimate) in estimates.items():
        assert estimate == pytest.approx(len(set(values_by_key[key])), rel=0.05)


def test_active_outlets(feed):
    outlets_by_key = defaultdict(list)
    for ts, outlet_id, *facet_values in rows(
        feed.select("ts", "outlet_id", *FACETS).dropna(subset=["ts", "outlet_id"])
    ):
        for period in (
            ("day", ts.date()),
            ("week", ts.date() - timedelta(ts.weekday())),
            ("all", None),
        ):
            for facet, value in zip(FACETS, facet_values, strict=True):
                if value is not None:
                    outlets_by_key[*period, facet, value].append(outlet_id)
    assert_distinct_counts(sketches.estimate_active_outlets(feed), outlets_by_key)


def orders_by_outlet_and_day(events_df):
    orders_by_key = defaultdict(list)
    for outlet_id, arrived_at, order_id in rows(
        events_df.select("outlet_id", "arrived_at", "order_id").dropna(
            subset="order_id"
        )
    ):
        orders_by_key[outlet_id, arrived_at.date()].append(order_id)
        orders_by_key[outlet_id, None].append(order_id)
    return orders_by_key


def test_distinct_orders(feed):
    result = sketches.estimate_distinct_orders(sketches.daily_order_sketches(feed))
    assert_distinct_counts(result, orders_by_outlet_and_day(feed))


def test_distinct_orders_from_stored_sketches(spark, sample_dir):
    orders_by_key = orders_by_outlet_and_day(
        read_table(spark, sample_dir, "order_events")
    )
    assert_distinct_counts(approx_distinct_orders(spark, sample_dir), orders_by_key)


def test_daily_sketch_size_is_bounded(spark):
    events_df = spark.range(500_000).selectExpr(
        "'shop' AS outlet_id", "string(id) AS order_id", "now() AS arrived_at"
    )
    assert (
        sketches.daily_order_sketches(events_df).select(F.length("orders")).first()[0]
        < 9_000
    )


def test_arrival_delays(feed):
    delays = defaultdict(list)
    for _, arrived_at, ts, channel in set(
        rows(feed.select("event_id", "arrived_at", "ts", "cha").dropna(subset="ts"))
    ):
        delays[arrived_at.date(), channel].append((arrived_at - ts) // TICK)
    result = rows(sketches.estimate_delay_quantiles(feed))
    assert len(result) == len(delays)
    for day, channel, count, *quantiles, max_delay in result:
        sorted_delays = sorted(delays[day, channel])
        assert (count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in sorted_delays
            assert bisect_left(sorted_delays, value) <= (probability + 0.002) * count
            assert bisect_right(sorted_delays, value) >= (probability - 0.002) * count


def test_extreme_delay_keeps_microsecond_precision(spark):
    far_future_ts = at(days=2_000_000) + TICK
    result = sketches.estimate_delay_quantiles(
        events(spark, [make_event(1, at(), "a", far_future_ts)] * 2)
    )
    assert rows(result) == [
        (at().date(), "ECOM", 1, *[(at() - far_future_ts) // TICK] * 4)
    ]


def test_frequent_combinations(feed):
    exact_counts = Counter(rows(feed.select("outlet_id", *DIMENSIONS)))
    total = exact_counts.total()
    result = rows(sketches.estimate_frequent_combinations(feed))
    estimates = {tuple(combination): estimate for *combination, estimate, _ in result}
    assert {row[-1] for row in result} == {total}
    assert len(estimates) == len(result)
    assert estimates.keys() >= {
        combination
        for combination, count in exact_counts.items()
        if count >= total / 1000
    }
    for combination, estimate in estimates.items():
        assert exact_counts[combination] >= total / 2000
        assert abs(estimate - exact_counts[combination]) <= total / 2000


@pytest.mark.parametrize("count", [0, 1])
def test_frequent_combinations_with_empty_partitions(spark, session_settings, count):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    result = sketches.estimate_frequent_combinations(
        transactions(spark, [{"order_id": "blank"}] * count)
    )
    assert rows(result) == [(*[None] * 6, 1, 1)] * count
