"""Replay a stored table through a streaming job to rebuild its state and output from historical data."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.exports import EXPORT_FOLDER, ExportFolder, export_folder_name
from tillroll.sources.folders import Folder
from tillroll.sources.scratch import new_scratch_folder
from tillroll.streaming.runner import read_landing_stream

MIN_REPLAY_BATCHES = 3

# Each replay batch becomes one micro-batch, and a stateful job may hold all of its rows at once.
ROWS_PER_REPLAY_BATCH = 1_000_000_000


def replay_in_order(
    df: DataFrame, time_column: str, size: int = ROWS_PER_REPLAY_BATCH
) -> Iterator[DataFrame]:
    """Replay `df` in equal-width time buckets of up to roughly `size` rows. Outliers go in the first or last bucket."""
    time_micros = F.unix_micros(time_column)
    row_count, lower_bound, upper_bound = df.agg(
        F.count("*"),
        *(
            F.percentile_approx(time_micros, quantile, 1000)
            for quantile in (0.01, 0.99)
        ),
    ).first()
    num_batches = max(MIN_REPLAY_BATCHES, math.ceil(row_count / size))
    bucket = F.width_bucket(
        time_micros, F.lit(lower_bound), F.lit(upper_bound), num_batches
    )
    return replay(df, F.least(F.greatest(bucket, F.lit(1)), F.lit(num_batches)))


def replay(df: DataFrame, batch_id: Column) -> Iterator[DataFrame]:
    """Write `df` to a landing directory in ascending `batch_id` order, yielding the stream after each batch."""
    folder = new_scratch_folder(df.sparkSession, "replay")
    df.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(
        folder / "waiting"
    )
    for landing_dir in _move_batches_to_landing(folder):
        yield read_landing_stream(df.sparkSession, landing_dir, df.schema)


def replay_exports(
    lines_df: DataFrame, num_batches: int = MIN_REPLAY_BATCHES
) -> Iterator[ExportFolder]:
    """Replay export lines as JSON Lines files in batches of whole exports, yielding the folder after each batch."""
    folder = new_scratch_folder(lines_df.sparkSession, "replay")
    batched_df = lines_df.select(
        "*",
        F.pmod(F.hash("export_name"), num_batches).alias("delivery"),
        export_folder_name(),
    )
    batched_df.hint("rebalance", EXPORT_FOLDER).write.partitionBy(
        "delivery", EXPORT_FOLDER
    ).json(folder / "waiting")
    for landing_dir in _move_batches_to_landing(folder):
        yield ExportFolder(lines_df.sparkSession, landing_dir, numbered=True)


def _move_batches_to_landing(folder: Folder) -> Iterator[str]:
    batch_ids = [
        name.partition("=")[2]
        for name in folder.names("waiting")
        if name.startswith("delivery=")
    ]
    folder.create("landing")
    for batch_id in sorted(batch_ids, key=int):
        folder.rename(f"waiting/delivery={batch_id}", f"landing/{batch_id}")
        yield folder / "landing"
