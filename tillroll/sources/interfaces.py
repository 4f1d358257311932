"""Protocols for the sources and sinks used by the catch-up jobs."""

from collections.abc import Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Source(Protocol):
    """A table that can be read by time range."""

    spark: SparkSession

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the rows within the optional, inclusive time bounds."""

    def purged_through(self) -> datetime | None:
        """Return the latest known cutoff of a purge that deleted rows."""


class Store(Source, Protocol):
    """A writable table whose write operations are idempotent."""

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert `df`, replacing existing rows that match on `keys`."""

    def replace_range(self, df: DataFrame, start: datetime, end: datetime) -> int:
        """Write the summaries for windows starting in [start, end), and return the row count."""

    def delete_through(self, cutoff: datetime) -> int:
        """Delete the rows at or before `cutoff`, and return the number deleted."""

    def leftovers(self) -> dict[str, int]:
        """Return row counts by path for orphaned data that is still on disk but no longer in the table."""
