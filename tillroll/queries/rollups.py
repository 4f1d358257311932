"""Summaries and reporting tables over the full transaction history."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.combinations import weekly_subtotals
from tillroll.operators.facets import multi_grain_counts, build_channel_histograms
from tillroll.operators.shapes import COMBINATION, FACET
from tillroll.operators.windows import HALF_HOURS, WindowGrid, boundary_differences
from tillroll.queries.common import (
    create_backfilled_store,
    scratch_path,
    with_json_entries,
)
from tillroll.session import unsorted_writes
from tillroll.sources.store import DayStore
from tillroll.sources.tables import read_table


def facet_rollup(
    spark: SparkSession, data_dir: str, grid: WindowGrid = HALF_HOURS
) -> DataFrame:
    """Backfill facet summaries per window, outlet and currency, with three shopper histograms per channel."""
    return with_json_entries(
        create_backfilled_store(FACET, spark, data_dir, grid).read()
    )


def combination_rollup(
    spark: SparkSession, data_dir: str, grid: WindowGrid = HALF_HOURS
) -> DataFrame:
    """Backfill combination summaries per window and outlet, with a labelled count per combination."""
    return create_backfilled_store(COMBINATION, spark, data_dir, grid).read()


def boundary_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlet windows where catch-up counts exceed backfill counts because of rows on the end boundary."""
    return boundary_differences(read_table(spark, data_dir, "transactions"))


def facet_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each half-hour window's three histograms into channel records. Rows with a null key are not merged."""
    merged = build_channel_histograms(
        HALF_HOURS.assign(read_table(spark, data_dir, "transactions"))
    )
    return merged.withColumnsRenamed(
        {"outlet_id": "outletId", "cur": "currency", "cha": "channel"}
    )


def multi_grain_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a flat table of facet counts at half-hour, day, week and month grain."""
    counts = multi_grain_counts(read_table(spark, data_dir, "transactions"))
    table = DayStore(
        spark, scratch_path(spark, "facet-counts"), counts.schema, "period_start"
    )
    with unsorted_writes(spark):
        table.replace_all(counts)
    return table.read()


def combination_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute weekly counts per outlet for every combination of dashboard filters."""
    return weekly_subtotals(read_table(spark, data_dir, "transactions"))
