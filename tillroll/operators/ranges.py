"""Rewrite time range joins as equi-joins on time buckets.

Joining requests to rows on outlet alone produces a per-outlet cross product, which is costly for hot outlets.
Instead, each range is split into whole days and progressively finer buckets towards its edges, and rows
are pre-aggregated per bucket. Only the edge bucket at either end is matched row by row. An outlet's
`depth`, the number of bucket widths it uses, depends on its peak daily row count.

Timestamps are microseconds since the epoch, and ranges are half-open: [`start`, `end`).
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.instants import DAY, to_micros
from tillroll.functions.joins import salted_lookup_join

DAY_WIDTH = to_micros(DAY)

# A day, an hour, three minutes, ten seconds and so on; each width evenly divides the previous one.
BUCKET_WIDTHS = (
    DAY_WIDTH,
    3_600_000_000,
    180_000_000,
    10_000_000,
    500_000,
    25_000,
    1_000,
    40,
    1,
)

# Sentinel level for edge buckets, which are matched row by row.
EDGE_LEVEL = -1


def bucket_start(ts_micros: Column, width: Column | int) -> Column:
    """Round `ts_micros` down to the start of its bucket of the given width."""
    return ts_micros - F.pmod(ts_micros, width)


def split_ranges_by_day(ranges: DataFrame, df: DataFrame) -> DataFrame:
    """Split each range into one slice per `day` on which its outlet has rows in `df`.

    Using only those days keeps unbounded ranges finite. An outlet's list has at most one entry per calendar day.
    """
    outlet_days = (
        df.filter("outlet_id IS NOT NULL")
        .groupBy("outlet_id")
        .agg(F.collect_set("day").alias("days"))
    )
    return (
        salted_lookup_join(
            ranges, outlet_days, "outlet_id", *ranges.columns, how="inner"
        )
        .select(*ranges.columns, F.explode("days").alias("day"))
        .withColumns(
            {
                "start": F.greatest("start", "day"),
                "end": F.least("end", F.col("day") + DAY_WIDTH),
            }
        )
        .filter("start < end")
    )


def bucket_depths(daily_counts: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Compute the depth that gives about `rows_per_bucket` on each outlet's peak day, omitting outlets of depth 1."""
    too_coarse = (
        (F.max("count") > rows_per_bucket * (DAY_WIDTH // width)).cast("int")
        for width in BUCKET_WIDTHS[:-1]
    )
    return (
        daily_counts.groupBy("outlet_id")
        .agg(sum(too_coarse, F.lit(1)).alias("depth"))
        .filter("depth > 1")
    )


def explode_bucket_levels(df: DataFrame, max_depth: int) -> DataFrame:
    """Explode each row into one row per `level` within its `depth`, with its `bucket` at that level."""
    buckets = F.array(
        *(bucket_start(F.col("at"), width) for width in BUCKET_WIDTHS[:max_depth])
    )
    return df.select(
        "*", F.posexplode(F.slice(buckets, 1, F.col("depth"))).alias("level", "bucket")
    )


def with_edge_bucket(df: DataFrame) -> DataFrame:
    """Add each row's finest `bucket`, with `level` set to `EDGE_LEVEL`."""
    return df.withColumns(
        {
            "level": F.lit(EDGE_LEVEL),
            "bucket": bucket_start(F.col("at"), _finest_width()),
        }
    )


def decompose_slices(slices: DataFrame, max_depth: int) -> DataFrame:
    """Decompose each day slice into disjoint segments that cover it exactly, each with a `level` and a `bucket`.

    A segment is either a full bucket from `explode_bucket_levels` or a partial bucket from `with_edge_bucket`.
    """
    start = F.col("start")
    end = F.col("end")
    depth = F.col("depth")
    # For each width, find the part of the slice that is aligned to bucket boundaries.
    widths = [
        *(
            F.when(depth > level, BUCKET_WIDTHS[level]).otherwise(1)
            for level in range(max_depth)
        ),
        1,
    ]
    aligned_bounds = [
        (-bucket_start(-start, width), bucket_start(end, width)) for width in widths
    ]
    runs = [(0, *aligned_bounds[0])]
    for level, ((coarse_start, coarse_end), (fine_start, fine_end)) in enumerate(
        pairwise(aligned_bounds), start=1
    ):
        runs.append((level, fine_start, F.least(coarse_start, fine_end)))
        runs.append((level, F.greatest(coarse_start, coarse_end), fine_end))
    run_structs = (
        F.struct(
            F.when(depth > level, level).otherwise(EDGE_LEVEL).alias("level"),
            F.when(depth > level, widths[level])
            .otherwise(_finest_width())
            .alias("step"),
            run_start.alias("run_start"),
            run_end.alias("run_end"),
        )
        for level, run_start, run_end in runs
    )
    passthrough_cols = slices.drop("start", "end").columns
    return (
        slices.select(*passthrough_cols, F.inline(F.array(*run_structs)))
        .filter("run_start < run_end")
        .withColumn(
            "start", F.explode(F.sequence("run_start", F.col("run_end") - 1, "step"))
        )
        .select(
            *passthrough_cols,
            "level",
            bucket_start(start, F.col("step")).alias("bucket"),
            "start",
            F.least(start + F.col("step"), "run_end").alias("end"),
        )
    )


def _finest_width() -> Column:
    return F.element_at(F.lit(list(BUCKET_WIDTHS)), F.col("depth"))
