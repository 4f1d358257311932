"""Tests for range joins and edge cases in the volume and mix reports."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    payment,
    rows,
    create_df,
    transactions,
)
from tillroll.functions.joins import salted_join, salted_lookup_join
from tillroll.operators import mix, ranges, volume
from tillroll.operators.rankings import top_n_with_shares
from tillroll.operators.requests import histograms_for
from tillroll.queries.dashboards_sql import REQUESTED_HISTOGRAMS
from tillroll.schema import LONG, STRING, build_schema
from tillroll.sources.tables import read_table


@pytest.mark.parametrize(("depth", "deepest"), [(1, 1), (1, 3), (3, 4), (9, 9)])
def test_range_decomposition_covers_each_row_exactly_once(spark, depth, deepest):
    rng = random.Random(depth)

    def sample_timestamp():
        width = rng.choice(ranges.BUCKET_WIDTHS)
        return (
            rng.randint(-1, 1) * ranges.DAY_WIDTH
            + rng.randint(-3, 3) * width
            + rng.randint(-1, 1)
        )

    timestamps = [sample_timestamp() for _ in range(200)]
    time_ranges = [
        (range_id, "shop", sample_timestamp(), sample_timestamp())
        for range_id in range(200)
    ]
    points_df = create_df(
        spark,
        build_schema(outlet_id=STRING, at=LONG),
        [("shop", ts) for ts in timestamps],
    )
    days_df = points_df.withColumn(
        "day", ranges.bucket_start(F.col("at"), ranges.DAY_WIDTH)
    )
    slices_df = ranges.split_ranges_by_day(
        create_df(
            spark,
            build_schema(id=LONG, outlet_id=STRING, start=LONG, end=LONG),
            time_ranges,
        ),
        days_df,
    )
    slices_df, points_df = (
        df.withColumn("depth", F.lit(depth)) for df in (slices_df, points_df)
    )
    buckets_df = (
        ranges.explode_bucket_levels(points_df, deepest)
        .withColumn("at", F.col("bucket"))
        .unionByName(ranges.with_edge_bucket(points_df))
    )
    joined_df = ranges.decompose_slices(slices_df, deepest).join(
        buckets_df, ["level", "bucket"]
    )
    expected = Counter(
        range_id
        for range_id, _, start, end in time_ranges
        for ts in timestamps
        if start <= ts < end
    )
    assert_rows(
        joined_df.filter("`start` <= `at` AND `at` < `end`").groupBy("id").count(),
        expected.items(),
    )


def test_only_high_volume_outlets_get_finer_buckets(spark):
    daily_counts_df = create_df(
        spark,
        build_schema(outlet_id=STRING, count=LONG),
        [("quiet", 10), ("busy", 5), ("busy", 11), ("hot", 241)],
    )
    assert_rows(
        ranges.bucket_depths(daily_counts_df, rows_per_bucket=10),
        [("busy", 2), ("hot", 3)],
    )


def test_finer_buckets_do_not_change_histograms(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, seed=11)
    requests_df, payments_df = (
        read_table(spark, data_dir, name)
        for name in ("summary_requests", "transactions")
    )
    assert_matches_sql(
        histograms_for(requests_df, payments_df, rows_per_bucket=1).toArrow(),
        REQUESTED_HISTOGRAMS,
        data_dir,
    )


def test_salted_join_matches_unsalted_join(spark):
    left_df = spark.range(90).selectExpr(
        "id", "if(id < 60, 0, nullif(id % 7, 6)) AS key"
    )
    right_df = spark.range(20).selectExpr("id AS other", "nullif(id % 5, 4) AS key")
    assert_rows(
        salted_join(left_df, right_df, ["key"], "id", lane_rows=8),
        rows(left_df.join(right_df, "key")),
    )


def test_top_n_breaks_ties_nulls_first_then_by_ascending_code_point(spark):
    records = [(None, name, 2) for name in ("😀", "ｚ", "a", None)] + [
        (None, "rare", 1),
        (None, "top", 11),
    ]
    counts_df = create_df(
        spark, build_schema(group=STRING, name=STRING, row_count=LONG), records
    )
    expected = [(1, "top", 0.55), (2, None, 0.1), (3, "a", 0.1), (4, "ｚ", 0.1)]
    assert_rows(
        top_n_with_shares(counts_df, ["group"], ["name"], 4).select(
            "place", "name", "share"
        ),
        expected,
    )


@pytest.mark.parametrize(("count", "flagged"), [(10, False), (11, True)])
def test_spike_requires_count_strictly_above_threshold(spark, count, flagged):
    # Four rows in every other half-hour window give a mean of 2 and a standard deviation of 2, so the threshold is 10.
    baseline = [at(-60 * hour) for hour in range(1, 169)] * 4
    just_before_baseline = [at(-30, weeks=-1)] * 50
    spikes_df = volume.detect_spikes(
        transactions(
            spark, map(payment, baseline + just_before_baseline + [at()] * count)
        )
    )
    assert_rows(spikes_df, [("shop", at(), count, 2.0, 2.0)] * flagged)


def test_percentiles_are_discrete_and_peak_ties_use_earliest_window(spark):
    window_counts = [*range(1, 19), 25, 25]
    timestamps = [
        at(30 * i) for i, count in enumerate(window_counts) for _ in range(count)
    ]
    result = volume.load_percentiles(
        transactions(spark, map(payment, timestamps)), [50, 51, 90]
    )
    assert_rows(result, [("shop", 20, 10, 11, 18, 25, at(30 * 18))])


def test_trailing_day_window_spans_midnight_but_not_empty_days(spark):
    series_df = volume.volume_series(
        transactions(spark, map(payment, [at(), at(60, days=1), at(120, days=3)]))
    )
    trailing_counts = dict(rows(series_df.select("window_start", "trailing_day")))
    assert len(trailing_counts) == 3 * 48
    assert [
        trailing_counts[ts]
        for ts in (at(-30, days=1), at(days=1), at(days=3), at(120, days=3))
    ] == [1, 0, 0, 1]


def test_drift_ranges_from_zero_to_one_and_requires_previous_week(spark):
    codes_by_week = {0: "AB", 1: "AABB", 2: "CCC", 4: "C"}
    payments = [
        payment(at(weeks=week), sloc=code, cic=None, sty=None)
        for week in codes_by_week
        for code in codes_by_week[week]
    ]
    monday = at(days=-2).date()
    expected = [
        (monday + timedelta(weeks=1), 4, 2, 0.0, 0),
        (monday + timedelta(weeks=2), 3, 4, 1.0, 1),
    ]
    assert_rows(
        mix.compute_weekly_drift(transactions(spark, payments)).drop(
            "outlet_id", "facet"
        ),
        expected,
    )


def test_salted_lookup_join_distributes_hot_key_across_partitions(
    spark, session_settings
):
    session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(9000).withColumn(
        "k", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    joined_df = salted_lookup_join(
        skewed_df,
        spark.range(4500).select(F.col("id").alias("k"), F.lit(1).alias("v")),
        "k",
        "id",
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.count("v").alias("matched"))
        .collect()
    )
    assert (
        sum(row.n for row in partition_counts),
        sum(row.matched for row in partition_counts),
    ) == (9000, 6000)
    assert max(row.n for row in partition_counts) < 900
