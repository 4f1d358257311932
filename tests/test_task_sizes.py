"""Tests that task count, not task size, grows with the input when rows fan out after the last shuffle."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import at, payment, get_executed_plan, transactions
from tillroll.operators.combinations import count_combinations, weekly_subtotals
from tillroll.operators.facets import multi_grain_counts, build_channel_histograms
from tillroll.operators.shapes import COMBINATION, FACET
from tillroll.operators.windows import HALF_HOURS

PERIOD_COUNTERS = {
    "histogram merge": lambda df: build_channel_histograms(HALF_HOURS.assign(df)),
    "facet summaries": FACET.rollup,
    "combination summaries": COMBINATION.rollup,
    "subtotals": weekly_subtotals,
}


@pytest.fixture
def growth_of_largest_task(spark, tmp_path, monkeypatch):
    """Return a function that measures the growth factor of an operator's largest task given 4x the outlets."""
    small_path, large_path = (
        tmp_path / name for name in ("small table", "large table")
    )
    for path, num_outlets in ((small_path, 1000), (large_path, 4000)):
        payments = [payment(at(), outlet_id=str(i)) for i in range(num_outlets)]
        transactions(spark, payments).withColumn(
            "order_id", F.md5("order_id")
        ).coalesce(1).write.parquet(str(path))
    input_bytes = sum(file.stat().st_size for file in small_path.glob("part-*"))
    monkeypatch.setattr(
        "tillroll.functions.tasks.INPUT_BYTES_PER_TASK",
        input_bytes // spark.sparkContext.defaultParallelism,
    )

    def get_max_partition_rows(operator, path):
        partition_counts_df = (
            operator(spark.read.parquet(str(path)))
            .groupBy(F.spark_partition_id())
            .count()
        )
        return max(count for _, count in partition_counts_df.collect())

    return lambda operator: get_max_partition_rows(
        operator, large_path
    ) / get_max_partition_rows(operator, small_path)


def test_subtotal_task_size_is_bounded(growth_of_largest_task):
    assert growth_of_largest_task(weekly_subtotals) < 2


def test_facet_summary_task_size_is_bounded(growth_of_largest_task):
    assert growth_of_largest_task(FACET.rollup) < 2


def test_histogram_merge_task_size_is_bounded(growth_of_largest_task):
    assert (
        growth_of_largest_task(
            lambda df: build_channel_histograms(HALF_HOURS.assign(df))
        )
        < 2
    )


def test_multi_grain_task_size_is_bounded(growth_of_largest_task):
    assert growth_of_largest_task(multi_grain_counts) < 2


@pytest.fixture
def table_worth(spark, tmp_path, monkeypatch):
    """Return a reader for eight equal files with nulls and a skewed outlet, sized to a given task count per core."""
    outlets = [*map(str, range(20)), None, *["hot"] * 100]
    payments = [
        payment(at(), outlet_id=outlet, sloc=location)
        for outlet in outlets
        for location in ("DE", None)
    ]
    for _ in range(8):
        transactions(spark, payments).coalesce(1).write.mode("append").parquet(
            str(tmp_path)
        )
    input_bytes = sum(file.stat().st_size for file in tmp_path.glob("part-*"))

    def read_sized_table(tasks_per_core):
        bytes_per_task = input_bytes / (
            tasks_per_core * spark.sparkContext.defaultParallelism
        )
        monkeypatch.setattr(
            "tillroll.functions.tasks.INPUT_BYTES_PER_TASK", bytes_per_task
        )
        return spark.read.parquet(str(tmp_path))

    return read_sized_table


@pytest.mark.parametrize("operator", PERIOD_COUNTERS.values(), ids=PERIOD_COUNTERS)
def test_shuffle_partition_counts_scale_with_large_input(spark, table_worth, operator):
    small_df, large_df, larger_df = (
        operator(table_worth(tasks_per_core)) for tasks_per_core in (0.01, 8, 32)
    )
    partition_counts = [
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(df))
        for df in (large_df, larger_df)
    ]
    assert [
        round(int(scaled) / int(baseline))
        for baseline, scaled in zip(*partition_counts)
    ] == [4, 4]
    assert large_df.dtypes == small_df.dtypes
    assert sorted(large_df.collect(), key=str) == sorted(small_df.collect(), key=str)


def test_skewed_window_in_large_input_is_split_across_tasks(
    table_worth, session_settings, monkeypatch
):
    session_settings({"spark.sql.files.minPartitionNum": "8"})
    partition_sizes = []

    def count_combinations_spy(rows, keys):
        partition_sizes.extend(
            count for _, count in rows.groupBy(F.spark_partition_id()).count().collect()
        )
        return count_combinations(rows, keys)

    monkeypatch.setattr(
        "tillroll.operators.combinations.count_combinations", count_combinations_spy
    )
    COMBINATION.rollup(table_worth(32).filter("outlet_id = 'hot'"))
    assert sum(partition_sizes) == 1600 and max(partition_sizes) <= 800
