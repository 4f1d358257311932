"""Repartition DataFrames according to the size of their input files."""

import math
from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame

from tillroll.sources.folders import get_file_size

INPUT_BYTES_PER_TASK = 4 << 20

# Maximum number of files sampled to estimate a table's size.
_MAX_SAMPLED_FILES = 200


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count for `df`, at one partition per `INPUT_BYTES_PER_TASK` of input files."""
    return math.ceil(_estimate_input_bytes(df) / INPUT_BYTES_PER_TASK)


def repartition_for_expansion(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` before a step that multiplies rows, basing the partition count on input file size.

    Adaptive query execution sizes partitions by shuffle read size and cannot account for later expansion.
    It chooses the partition count only when the input files are small or `df` is not file-based.
    """
    num_partitions = estimate_partition_count(df)
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def _estimate_input_bytes(df: DataFrame) -> float:
    files = [] if df.isStreaming else sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    return len(files) * fmean(
        get_file_size(df.sparkSession, file) for file in sampled_files
    )
