"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_local, unsorted_writes
from tillroll.sources.folders import Folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch directory under the shared `spark.checkpoint.dir`."""
    return Folder(spark, f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}")


def materialise(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so it is computed once and survives executor loss.

    `split_by` is a low-cardinality partition column. It becomes the last column and enables partition pruning.
    """
    path = new_scratch_folder(df.sparkSession, "step").path
    if split_by:
        with unsorted_writes(df.sparkSession):
            df.write.parquet(path, partitionBy=split_by)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written(df: DataFrame) -> Iterator[DataFrame]:
    """Materialise `df` in scratch storage for the duration of the context, deleting the files on exit."""
    scratch_dir = Folder(df.sparkSession, _get_checkpoint_dir(df.sparkSession))
    name = f"step-{uuid.uuid4().hex}"
    df.write.parquet(scratch_dir / name)
    scratch_dir.note_written(name)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(scratch_dir / name)
    finally:
        scratch_dir.erase_if_own(name)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()
