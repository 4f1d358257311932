"""Equi-joins for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, as in `groupBy`, keeping the left key columns.

    Adaptive query execution (AQE) can split a skewed key in this join even if one side was just grouped by the
    same keys. A plain join would reuse that side's partitioning, which prevents the split.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    lane_rows: int = 10_000,
) -> DataFrame:
    """Run a many-to-many inner join, salted so that a task gets at most about `lane_rows` left rows per key.

    AQE detects skew from input size, so it misses keys whose join output is huge. Here each key's left rows
    are hashed on `spread_by` into as many salt buckets as needed, and its right rows are replicated to
    every bucket. A low-frequency key has a single bucket and needs no replication.
    """
    salt_counts = (
        left.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / lane_rows).alias("_lanes"))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    salted_left = null_safe_join(left, salt_counts, keys).withColumn(
        "_lane", F.pmod(F.xxhash64(spread_by), "_lanes")
    )
    replicated_right = null_safe_join(right, salt_counts, keys).withColumn(
        "_lane", all_salts
    )
    return salted_left.join(replicated_right, [*keys, "_lanes", "_lane"]).drop(
        "_lanes", "_lane"
    )


def count_by_key_and_salt(df: DataFrame, key: str, *spread_by: str) -> DataFrame:
    """Count rows per `key` and salt (`_lane`), using the same salting as `salted_lookup_join`."""
    return _with_salt(df, spread_by).groupBy(key, "_lane").count()


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *spread_by: str,
    how: str = "left",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join `df` to `lookup_df` on `key`, salting each key to distribute it across tasks.

    The salt is a hash of `spread_by`. Lookup rows are replicated only for the salts that occur with their key,
    which avoids needless copies for rare keys. `df` is read twice and should be cheap to compute, unless
    `lookup_df` was derived from `count_by_key_and_salt` on `df` and still has the `_lane` column.
    If `may_broadcast` is false, neither side is broadcast, regardless of Spark's size estimates.
    """
    salted_df = _with_salt(df, spread_by)
    if "_lane" in lookup_df.columns:
        replicated_df = lookup_df
    else:
        replicated_df = (
            salted_df.select(key, "_lane")
            .distinct()
            .join(lookup_df if may_broadcast else lookup_df.hint("merge"), key)
        )
    return salted_df.join(
        replicated_df if may_broadcast else replicated_df.hint("merge"),
        [key, "_lane"],
        how,
    ).drop("_lane")


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_lane", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
