"""Shared helpers for sanitising text, building row keys and passing text batches to Python workers."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.session import set_defaults

# Approximate amount of text a task processes at once: bytes per batch, and characters per chunk of a single text.
SLICE_BYTES = 1 << 20
TEXT_CHUNK_CHARS = 1 << 16

_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0d]")


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to valid UTF-8, aliased as `text`. Nulls become empty strings and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key() -> Column:
    """Build a key that identifies a document even if its id is null or not unique. Only duplicate rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64(sanitise_text()).alias("digest")).alias(
        "key"
    )


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return each row's `key`, with the original columns nested in a `row` struct to avoid name collisions."""
    return documents.select(row_key(), F.struct("*").alias("row"))


def exclude_by_key(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `excluded_keys`, keeping all columns."""
    return (
        with_row_key(documents)
        .join(excluded_keys.select("key"), "key", "left_anti")
        .select("row.*")
    )


def iter_text_chunks(text: str, size: int = TEXT_CHUNK_CHARS) -> Iterator[str]:
    """Split text into chunks of about `size` characters without breaking words."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices containing about `SLICE_BYTES` of `text` each."""
    for batch in filter(len, batches):
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // SLICE_BYTES
        )
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about `SLICE_BYTES`, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and the default limit is 64 times as large.
    """
    applied_keys = set_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def map_text_batches(
    df: DataFrame,
    columns_ddl: str,
    create_mapper: Callable[[], Callable[[list[str]], Sequence]],
) -> DataFrame:
    """Replace `text`, which must not be null, with the columns declared in `columns_ddl`.

    Each task calls `create_mapper` once. The returned function maps a list of texts to the new columns.
    """
    new_fields = StructType.fromDDL(columns_ddl)
    schema = StructType([*df.drop("text").schema, *new_fields])
    arrow_types = to_arrow_schema(new_fields).types

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in slices(batches):
            mapper = mapper or create_mapper()
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(mapper(batch["text"].to_pylist()), arrow_types)
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *columns], names=schema.names
            )

    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame, column_ddl: str, func: Callable[[str], object]
) -> DataFrame:
    """Replace `text` with the single column declared in `column_ddl`, computed by applying `func` to each text."""
    return map_text_batches(
        df, column_ddl, lambda: lambda texts: [[func(text) for text in texts]]
    )
