"""Top-N rankings with each entry's share of its group total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.instants import utc_day
from tillroll.functions.joins import null_safe_join
from tillroll.operators.combinations import count_combinations
from tillroll.schema import DIMENSIONS


def top_n_with_shares(
    counts: DataFrame, group_cols: Sequence[str], entry_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` entries per group by `row_count`, breaking ties by `entry_cols` ascending.

    The totals are computed in a separate aggregation. That leaves the ranking as the only window
    function, so Spark limits each task's output to `n` rows per group before the shuffle.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("row_count"), *entry_cols
    )
    top_n = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= n
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("row_count").alias("total"))
    share = F.col("row_count") / F.col("total")
    return null_safe_join(top_n, totals, group_cols).select(
        *group_cols, "place", *entry_cols, "row_count", share.alias("share")
    )


def most_common_combinations(transactions: DataFrame, n: int = 5) -> DataFrame:
    """Return each outlet's `n` most common combinations of the five dimensions."""
    return top_n_with_shares(
        count_combinations(transactions, ["outlet_id"]), ["outlet_id"], DIMENSIONS, n
    )


def daily_top_outlets(transactions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` outlets by transaction count for each UTC day and currency."""
    counts = (
        transactions.filter("ts IS NOT NULL AND outlet_id IS NOT NULL")
        .groupBy(utc_day("ts").alias("utc_day"), "cur", "outlet_id")
        .agg(F.count("*").alias("row_count"))
    )
    return top_n_with_shares(counts, ["utc_day", "cur"], ["outlet_id"], n)
