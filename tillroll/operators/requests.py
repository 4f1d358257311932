"""Evaluate batches of dashboard requests, each with an outlet, a time range and dimension filters.

A null bound is unbounded and a null dimension matches any value. High-volume outlets also get the most
requests, so requests are never joined to rows on outlet alone; see `ranges`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import null_safe_join, salted_join
from tillroll.operators.archive import (
    SUMMARY_NAMES,
    combination_items,
    newest_combination_documents,
)
from tillroll.operators.combinations import count_combinations
from tillroll.operators.facets import histogram_columns
from tillroll.operators.ranges import (
    DAY_WIDTH,
    EDGE_LEVEL,
    with_edge_bucket,
    bucket_depths,
    bucket_start,
    split_ranges_by_day,
    explode_bucket_levels,
    decompose_slices,
)
from tillroll.schema import DIMENSIONS, FACETS
from tillroll.sources.scratch import materialise

_UNBOUNDED_MICROS = 2**63 - 1


def histograms_for(
    requests: DataFrame, transactions: DataFrame, rows_per_bucket: int = 2_000
) -> DataFrame:
    """Return the matching transaction count and the three facet histograms for each request.

    Both range bounds are inclusive. Each distinct subquery (range segment and filters) is evaluated once,
    however many requests share it. `rows_per_bucket` affects only performance.
    """
    facts = transactions.filter("outlet_id IS NOT NULL AND ts IS NOT NULL").select(
        "outlet_id", *DIMENSIONS, F.unix_micros("ts").alias("at")
    )
    daily_counts = materialise(_with_day(facts).groupBy("outlet_id", "day").count())
    depths = materialise(bucket_depths(daily_counts, rows_per_bucket))
    max_depth = depths.agg(F.max("depth")).first()[0] or 1

    def with_depth(df: DataFrame) -> DataFrame:
        return null_safe_join(df, depths, ["outlet_id"], "left").fillna({"depth": 1})

    bucket_keys = ["outlet_id", "level", "bucket"]
    subquery_keys = [*bucket_keys, "start", "end", "wanted"]
    total = F.sum("row_count").alias("row_count")
    segments = decompose_slices(
        split_ranges_by_day(with_depth(_to_time_ranges(requests)), daily_counts),
        max_depth,
    )
    subqueries = materialise(segments.select(*subquery_keys).distinct())
    bucket_counts = count_combinations(
        explode_bucket_levels(with_depth(facts), max_depth), bucket_keys
    ).withColumn("at", F.col("bucket"))
    # Keep individual rows only for the edge buckets where a request starts or ends.
    edge_rows = with_edge_bucket(with_depth(facts)).join(
        subqueries.filter(F.col("level") == EDGE_LEVEL), bucket_keys, "left_semi"
    )
    all_counts = bucket_counts.unionByName(
        edge_rows.withColumn("row_count", F.lit(1)).select(*bucket_counts.columns)
    )
    subquery_results = (
        salted_join(
            subqueries.withColumn("lot", F.struct("start", "end", "wanted")),
            all_counts,
            bucket_keys,
            "lot",
            1_000,
        )
        .filter(
            (F.col("at") >= F.col("start"))
            & (F.col("at") < F.col("end"))
            & _matches_filters()
        )
        .unpivot([*subquery_keys, "row_count"], list(FACETS), "facet", "name")
        .groupBy(*subquery_keys, "facet", "name")
        .agg(total)
    )
    # Null names have not been filtered out yet, so any one facet's counts sum to the total match count.
    match_count = F.sum(F.when(F.col("facet") == "sty", F.col("row_count"))).alias(
        "row_count"
    )
    histograms = (
        segments.join(subquery_results, subquery_keys)
        .groupBy("request_id", "facet", "name")
        .agg(total)
        .groupBy("request_id")
        .agg(match_count, *histogram_columns())
    )
    return _fill_missing_requests(requests, histograms)


def filter_counts_for(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Count the matching transactions and windows for each request from stored combination summaries.

    Items are pre-aggregated per window for each subset of dimensions requested for their day (at most 32).
    Each request is then equi-joined to those totals and matches one row per window.
    """
    items = _with_window_bounds(
        combination_items(newest_combination_documents(archive))
    )
    windows = _with_window_bounds(archive.select("outlet_id", "start_time", "end_time"))
    slices = materialise(split_ranges_by_day(_to_time_ranges(requests), windows))
    filter_mask = F.struct(
        *(F.isnotnull(f"wanted.{dim}").alias(dim) for dim in DIMENSIONS)
    )
    requested_subsets = slices.groupBy("outlet_id", "day").agg(
        F.collect_set(filter_mask).alias("subsets")
    )
    join_keys = ["outlet_id", "day", "wanted"]
    window_counts = (
        null_safe_join(items, requested_subsets, ["outlet_id", "day"])
        .withColumn("subset", F.explode("subsets"))
        .withColumn(
            "wanted",
            F.struct(
                *(
                    F.when(F.col("subset")[dim], F.col(dim)).alias(dim)
                    for dim in DIMENSIONS
                )
            ),
        )
        .filter(filter_mask == F.col("subset"))
        .groupBy(*join_keys, "at", "until")
        .agg(F.sum("row_count").alias("row_count"))
    )
    counts = (
        salted_join(slices, window_counts, join_keys, spread_by="request_id")
        .filter(_contains_window())
        .groupBy("request_id")
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("windows"))
    )
    return _fill_missing_requests(requests, counts)


def documents_for(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the stored documents for each request's outlet whose window is fully contained in its range."""
    documents = _with_window_bounds(archive)
    slices = materialise(
        split_ranges_by_day(_to_time_ranges(requests).drop("wanted"), documents)
    )
    return (
        salted_join(slices, documents, ["outlet_id", "day"], spread_by="request_id")
        .filter(_contains_window())
        .select("request_id", *archive.columns)
        .withColumnsRenamed(SUMMARY_NAMES)
    )


def _to_time_ranges(requests: DataFrame) -> DataFrame:
    end = F.coalesce(F.unix_micros("to_time") + 1, F.lit(_UNBOUNDED_MICROS))
    return requests.select(
        "request_id",
        "outlet_id",
        F.struct(*DIMENSIONS).alias("wanted"),
        F.coalesce(F.unix_micros("from_time"), F.lit(-_UNBOUNDED_MICROS)).alias(
            "start"
        ),
        end.alias("end"),
        end.alias("request_end"),
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", bucket_start(F.col("at"), DAY_WIDTH))


def _with_window_bounds(documents: DataFrame) -> DataFrame:
    bounds = {"at": "start_time", "until": "end_time"}
    return _with_day(
        documents.withColumns(
            {
                name: F.unix_micros(F.to_timestamp(source_col))
                for name, source_col in bounds.items()
            }
        )
    )


def _contains_window() -> Column:
    """Check that the window starts within this slice and ends within the request's range."""
    return F.expr("`start` <= `at` AND `at` < `end` AND `until` < request_end")


def _matches_filters() -> Column:
    return F.expr(
        " AND ".join(
            f"(wanted.{dim} IS NULL OR wanted.{dim} = {dim})" for dim in DIMENSIONS
        )
    )


def _fill_missing_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    return requests.select("request_id").join(results, "request_id", "left").fillna(0)
