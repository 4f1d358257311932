"""File-based tables, partitioned by UTC day, that any reader can load by path.

    <path>/epoch_day=19783/part-....parquet

Writes go through `staging` and rewrite only the affected partitions. Only one job may use a table at a time.
"""

import json
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillroll.functions.instants import (
    DAY,
    MICROSECOND,
    is_between,
    to_micros,
    utc_midnight,
    period_number,
    shift_timestamp,
)
from tillroll.functions.joins import null_safe_join
from tillroll.functions.sieve import BloomFilter, sieve
from tillroll.schema import LONG, build_schema
from tillroll.sources import staging
from tillroll.sources.folders import Folder
from tillroll.sources.scratch import written
from tillroll.sources.tables import conform_to_schema

# File formats that support nested types, with the options needed for a lossless round trip.
FILE_FORMATS = {
    "parquet": {"compression": "zstd"},
    "orc": {},
    "json": {
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}

_LAYOUT_FILE = "_layout.json"


class MicroBatch(NamedTuple):
    """Identifier of a stream's micro-batch, used by stores to make retries idempotent."""

    stream: str
    number: int

    def receipt(self, back: int = 0) -> str:
        """Return the commit marker path for this batch, or for the one `back` batches earlier."""
        return f"_batches/{self.stream}-{self.number - back}"


class BloomFilteredExtract(NamedTuple):
    """A copy of all `rows` in a store whose `keys` pass the Bloom filter `bloom`."""

    rows: DataFrame
    bloom: BloomFilter
    keys: Sequence[str]


class DayStore:
    """A table at `path`, partitioned on `time_column` by UTC day or a custom `period`.

    The time column may be a timestamp, a date or an ISO string; without one, the table is unpartitioned.
    A store that does not exist reads as empty and is created on the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str | None = None,
        file_format: str = "parquet",
        period: timedelta = DAY,
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"unknown file format {file_format!r}; use one of {', '.join(FILE_FORMATS)}"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time_column = time_column
        self.file_format = file_format
        self.period = period
        self._root = Folder(spark, path)
        self._partition = "epoch_day" if period == DAY else "epoch_period"
        self._split_by = [self._partition] if time_column else []
        self._layout = [
            schema.simpleString(),
            time_column,
            file_format,
            to_micros(period),
        ]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "DayStore":
        """Open an existing store using its saved layout metadata."""
        root = Folder(spark, path)
        if not root.exists(_LAYOUT_FILE):
            raise ValueError(f"{path} holds no store")
        schema, time_column, file_format, period = json.loads(
            root.read_text(_LAYOUT_FILE)
        )
        return cls(
            spark,
            path,
            StructType.fromDDL(schema),
            time_column,
            file_format,
            period * MICROSECOND,
        )

    def exists(self) -> bool:
        """Return whether the store was ever written, even with no rows. Raise if the path contains other data."""
        return bool(self._entries()) or self._root.exists()

    def has(self, batch: MicroBatch | None) -> bool:
        """Return whether `batch` is already committed. Only valid for a stream's last two micro-batches."""
        staging.complete_pending_swap(self._root)
        return batch is not None and self._root.exists(batch.receipt())

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the rows within the optional, inclusive time bounds, pruning partitions before listing files.

        The result is only valid until the next write.
        """
        if since is None and until is None:
            return self._rows(self._entries())
        entries = self._between(since, until)
        periods = [_parse_partition_period(entry) for entry in entries]
        partition_filter = F.col(self._partition).between(
            min(periods, default=0), max(periods, default=0)
        )
        return (
            self._load(entries)
            .filter(partition_filter & is_between(self._time(), since, until))
            .drop(self._partition)
        )

    def read_around(self, starts_df: DataFrame, duration: timedelta) -> DataFrame:
        """Read the partitions overlapping intervals of `duration`, given a single column of start times."""
        start_column = starts_df.columns[0]
        overlapping_periods = F.sequence(
            *(
                period_number(bound, self.period)
                for bound in (start_column, shift_timestamp(start_column, duration))
            )
        )
        return self._rows(
            self._on(
                {
                    period
                    for (period,) in starts_df.select(F.explode(overlapping_periods))
                    .distinct()
                    .collect()
                }
            )
        )

    def append(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        files_per_day: int | None = None,
    ) -> None:
        """Append `df`. AQE sizes the output files; set `files_per_day` when AQE is off, as in stateful streams."""
        if not self.has(batch):
            self._replace([], df, batch, files_per_day)

    def copy_in(self, df: DataFrame) -> None:
        """Append `df` without a shuffle, for bulk loads. Each task writes one file per day in its input."""
        self._swap_in([], self._with_period(df))

    def replace_all(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        if not self.has(batch):
            self._replace(self._entries(), df, batch)

    def replace_range(self, df: DataFrame, start: datetime, end: datetime) -> int:
        """Overwrite [start, end) with `df`, whose rows must fall in that range, and return the row count.

        If the range has no existing rows, this appends without rewriting any files.
        """
        stale_entries, retained_df, _ = self._cut_out(start, end - MICROSECOND)
        self._replace(
            stale_entries,
            (
                retained_df.union(conform_to_schema(df, self.schema))
                if stale_entries
                else df
            ),
        )
        return self.read(start, end - MICROSECOND).count()

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch: MicroBatch | None = None
    ) -> None:
        """Insert `df`, replacing all existing rows that match on `keys` using null-safe equality."""
        if self.has(batch):
            return
        if not self._entries():
            self._replace([], df, batch)
        elif self.time_column is None:
            self._merge(self._entries(), df, df.select(*keys), batch)
        else:
            with written(conform_to_schema(df, self.schema)) as updates_df:
                update_keys_df = updates_df.select(*keys).distinct()
                matched_df = (
                    updates_df
                    if self.time_column in keys
                    else null_safe_join(self.read(), update_keys_df, keys, "left_semi")
                )
                self._merge(
                    self._holding(matched_df), updates_df, update_keys_df, batch
                )

    def replace_matching(
        self,
        df: DataFrame,
        delete_keys_df: DataFrame,
        extract: BloomFilteredExtract | None = None,
    ) -> None:
        """Insert `df`, and delete existing rows that match `delete_keys_df` on all of its columns.

        The delete keys must include the time column, which identifies the partitions to rewrite without a scan.
        Rows that cannot match are copied without a shuffle. Passing an `extract` that contains all rows
        to be deleted avoids the scan for candidates.
        """
        stale_entries = self._holding(delete_keys_df)
        if extract:
            candidates_df = extract.rows.filter(self._belongs_to(stale_entries))
            unmatched_df = sieve(
                self._rows(stale_entries), extract.bloom, extract.keys
            ).others
        else:
            candidates_df, unmatched_df = sieve(
                self._rows(stale_entries), delete_keys_df, delete_keys_df.columns
            )
        retained_df = null_safe_join(
            candidates_df, delete_keys_df, delete_keys_df.columns, "left_anti"
        )
        self._swap_in(
            stale_entries,
            self._dealt(retained_df.union(conform_to_schema(df, self.schema))).union(
                self._with_period(unmatched_df)
            ),
        )

    def add_counts(
        self, deltas_df: DataFrame, keys: Sequence[str], batch: MicroBatch | None = None
    ) -> None:
        """Add `deltas_df` to the count columns (all except `keys`), dropping rows whose counts are all zero."""
        count_columns = [name for name in self.schema.names if name not in keys]

        def sum_counts(df: DataFrame) -> DataFrame:
            totals_df = df.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in count_columns)
            )
            return totals_df.filter(
                " OR ".join(f"`{name}` != 0" for name in count_columns)
            )

        # Evaluate even an already committed batch, because a stateful stream only saves its state on evaluation.
        with written(sum_counts(deltas_df)) as net_deltas_df:
            if not self.has(batch):
                stale_entries = self._holding(net_deltas_df)
                self._replace(
                    stale_entries,
                    sum_counts(self._rows(stale_entries).unionByName(net_deltas_df)),
                    batch,
                )

    def delete_through(self, cutoff: datetime) -> int:
        """Delete the rows at or before `cutoff`, and return the number deleted. Rows with a null time are kept.

        Expired partitions are dropped, and only the one containing the cutoff is rewritten. Files written by
        this run are deleted; files from other runs are reported by `leftovers`.
        """
        stale_entries, retained_df, deleted_count = self._cut_out(None, cutoff)
        if deleted_count:
            staging.record_purge(self._root, cutoff)
            self._replace(stale_entries, retained_df)
        return deleted_count

    def purged_through(self) -> datetime | None:
        """Return the latest cutoff of a purge that deleted rows."""
        return staging.get_last_purge_cutoff(self._root)

    def leftovers(self) -> dict[str, int]:
        """Return row counts by path for orphaned data written by other runs."""
        staging.complete_pending_swap(self._root)
        return staging.leftovers(self._root, self._reader(self.schema))

    def _time(self) -> Column:
        if isinstance(self.schema[self.time_column].dataType, DateType):
            return utc_midnight(self.time_column)
        return F.col(self.time_column).cast("timestamp")

    def _period(self) -> Column:
        return period_number(self._time(), self.period).alias(self._partition)

    def _entries(self) -> list[str]:
        """List the table's partition directories, or its data files if it is unpartitioned."""
        staging.complete_pending_swap(self._root)
        entries = self._root.names()
        if self._root.exists(_LAYOUT_FILE):
            if (
                layout := json.loads(self._root.read_text(_LAYOUT_FILE))
            ) != self._layout:
                raise ValueError(f"{self.path} holds {layout}, not {self._layout}")
        elif entries:
            raise ValueError(f"{self.path} holds files that are no store")
        return entries

    def _on(self, periods: Collection[int | None]) -> list[str]:
        return [
            entry
            for entry in self._entries()
            if _parse_partition_period(entry) in periods
        ]

    def _holding(self, df: DataFrame) -> list[str]:
        return self._on(
            {period for (period,) in df.select(self._period()).distinct().collect()}
        )

    def _belongs_to(self, entries: Iterable[str]) -> Column:
        periods = [_parse_partition_period(entry) for entry in entries]
        non_null_periods = [period for period in periods if period is not None]
        return F.when(self._time().isNull(), None in periods).otherwise(
            self._period().isin(non_null_periods)
        )

    def _between(self, since: datetime | None, until: datetime | None) -> list[str]:
        min_period = (
            to_micros(since) // to_micros(self.period) if since else float("-inf")
        )
        max_period = (
            to_micros(until) // to_micros(self.period) if until else float("inf")
        )
        return [
            entry
            for entry in self._entries()
            if (period := _parse_partition_period(entry)) is not None
            and min_period <= period <= max_period
        ]

    def _reader(self, schema: StructType) -> DataFrameReader:
        return (
            self.spark.read.format(self.file_format)
            .options(**FILE_FORMATS[self.file_format])
            .schema(schema)
        )

    def _load(self, entries: Iterable[str]) -> DataFrame:
        schema = (
            build_schema(self.schema, **{self._partition: LONG})
            if self.time_column
            else self.schema
        )
        paths = [self._root / entry for entry in entries]
        return self._reader(schema).load(
            paths, **({"basePath": self.path} if paths else {})
        )

    def _rows(self, entries: Iterable[str]) -> DataFrame:
        return self._load(entries).drop(self._partition)

    def _with_period(self, df: DataFrame) -> DataFrame:
        df = conform_to_schema(df, self.schema)
        return df.select("*", self._period()) if self.time_column else df

    def _dealt(self, df: DataFrame, files_per_day: int | None = None) -> DataFrame:
        """Repartition for writing. Rebalancing puts a small partition in one file and splits a large one across tasks."""
        df = self._with_period(df)
        if files_per_day:
            return df.repartition(
                *self._split_by,
                F.pmod(F.xxhash64(*self.schema.names), F.lit(files_per_day)),
            )
        return df.hint("rebalance", *self._split_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.partitionBy(self._split_by)
            .format(self.file_format)
            .options(**FILE_FORMATS[self.file_format])
        )

    def _replace(
        self,
        stale_entries: Sequence[str],
        df: DataFrame,
        batch: MicroBatch | None = None,
        files_per_day: int | None = None,
    ) -> None:
        """Repartition `df` and write it in place of `stale_entries`."""
        self._swap_in(stale_entries, self._dealt(df, files_per_day), batch)

    def _swap_in(
        self,
        stale_entries: Sequence[str],
        df: DataFrame,
        batch: MicroBatch | None = None,
    ) -> None:
        """Replace `stale_entries` with `df`, which already has its partition column and is distributed for writing."""
        retained_entries = set(self._entries()) - set(stale_entries)
        with staging.staged(self._root, self._writer(df)) as (
            staging_dir,
            staged_entries,
        ):
            new_entries = [
                entry for entry in staged_entries if entry not in retained_entries
            ]
            new_entries += [
                f"{partition}/{file}"
                for partition in retained_entries & set(staged_entries)
                for file in self._root.names(f"{staging_dir}/{partition}")
            ]
            if not new_entries and not stale_entries:
                return
            if not self._root.exists(_LAYOUT_FILE):
                self._root.publish_text(_LAYOUT_FILE, json.dumps(self._layout))
            staging.swap_staged_entries(
                self._root,
                staging_dir,
                stale_entries,
                dict(zip(new_entries, new_entries)),
                batch and batch.receipt(),
            )
        if batch:
            self._root.erase_if_own(batch.receipt(back=2))

    def _merge(
        self,
        stale_entries: Sequence[str],
        df: DataFrame,
        delete_keys_df: DataFrame,
        batch: MicroBatch | None = None,
    ) -> None:
        retained_df = null_safe_join(
            self._rows(stale_entries),
            delete_keys_df,
            delete_keys_df.columns,
            "left_anti",
        )
        self._replace(
            stale_entries, retained_df.union(conform_to_schema(df, self.schema)), batch
        )

    def _cut_out(
        self, since: datetime | None, until: datetime
    ) -> tuple[list[str], DataFrame, int]:
        """Plan a time range delete: return the affected partitions, their retained rows and the count to delete."""
        candidate_entries = self._between(since, until)
        in_range = is_between(self._time(), since, until)
        counts_df = (
            self._load(candidate_entries)
            .groupBy(self._partition)
            .agg(F.count_if(in_range), F.count_if(~in_range))
        )
        affected_counts = [
            (period, deleted, retained)
            for period, deleted, retained in (
                counts_df.collect() if candidate_entries else ()
            )
            if deleted
        ]
        retained_df = self._rows(
            self._on({period for period, _, retained in affected_counts if retained})
        ).filter(~in_range)
        return (
            self._on({period for period, _, _ in affected_counts}),
            retained_df,
            sum(deleted for _, deleted, _ in affected_counts),
        )


def _parse_partition_period(entry: str) -> int | None:
    """Parse the epoch day or period from a partition name. Return None for the null partition or an unpartitioned store."""
    value = entry.partition("=")[2]
    return int(value) if value.lstrip("-").isdigit() else None
