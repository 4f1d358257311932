"""Back-to-back time windows, and the backlog of finished ones that a run has to summarise."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.instants import (
    EPOCH,
    HALF_HOUR,
    HOUR,
    MICROSECOND,
    as_utc,
    floor_to_period,
    from_micros,
    is_between,
    format_iso_timestamp,
    period_start,
    shift_timestamp,
)


@dataclass(frozen=True)
class WindowGrid:
    """Windows of one length, of which one starts at `origin`.

    A window is [start, end), or [start, end] with `include_end`; then a row that lies exactly on a
    bound belongs to both neighbours.
    """

    length: timedelta = HALF_HOUR
    origin: datetime = EPOCH
    include_end: bool = False

    def __post_init__(self):
        if self.length <= timedelta(0):
            raise ValueError(f"the window length must be positive, not {self.length}")

    def start_of(self, ts: Column | str = "ts") -> Column:
        """The start of the latest window that holds `ts`."""
        return floor_to_period(ts, self.length, self.origin)

    def next_start(self, moment: datetime) -> datetime:
        """The start of the first window that begins at or after `moment`."""
        return as_utc(moment) + (as_utc(self.origin) - as_utc(moment)) % self.length

    def assign(self, rows: DataFrame) -> DataFrame:
        """Give each dated row once per window that holds it, with its `window_start`."""
        start = self.start_of()
        if self.include_end:
            both = F.array(shift_timestamp(start, -self.length), start)
            start = F.explode(
                F.when(start == F.col("ts"), both).otherwise(F.array(start))
            )
        return rows.filter("ts IS NOT NULL").withColumn("window_start", start)


HALF_HOURS = WindowGrid()


def iso_bounds(length: timedelta) -> list[Column]:
    """`startTime` and `endTime`, as summaries spell them, of the window at `window_start`."""
    return [
        format_iso_timestamp("window_start").alias("startTime"),
        format_iso_timestamp(shift_timestamp("window_start", length)).alias("endTime"),
    ]


def summary_header(length: timedelta) -> list[Column]:
    """The three columns with which summaries of both shapes begin."""
    return [F.col("outlet_id").alias("outletId"), *iso_bounds(length)]


def filter_time_range(rows: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """The rows with start <= ts <= end."""
    return rows.filter(is_between(F.col("ts"), start, end))


def default_start(now: datetime) -> datetime:
    """Where a job without a checkpoint begins: at the top of the previous UTC hour."""
    return as_utc(now).replace(minute=0, second=0, microsecond=0) - HOUR


class BacklogActivity(NamedTuple):
    """How many windows of a backlog hold rows, and when the last of those starts."""

    windows_with_rows: int
    last_start: datetime | None


@dataclass(frozen=True)
class Backlog:
    """The first `windows` windows from the origin of `grid`."""

    grid: WindowGrid
    windows: int

    @classmethod
    def since(
        cls,
        checkpoint: datetime | None,
        now: datetime,
        length: timedelta = HALF_HOUR,
        include_end: bool = True,
    ) -> "Backlog":
        """The windows from `checkpoint`, or else from the default start, that end strictly before `now`."""
        grid = WindowGrid(length, as_utc(checkpoint or default_start(now)), include_end)
        return cls(grid, max(0, (as_utc(now) - grid.origin - MICROSECOND) // length))

    @property
    def start(self) -> datetime:
        """When the first window starts."""
        return self.grid.origin

    @property
    def end(self) -> datetime:
        """When the last window ends, which is the next checkpoint."""
        return self.start + self.windows * self.grid.length

    def assign(self, rows: DataFrame) -> DataFrame:
        """Like `WindowGrid.assign`, for these windows only. The time filter reaches the scan."""
        windowed = self.grid.assign(filter_time_range(rows, self.start, self.end))
        last_start = self.end - self.grid.length
        return windowed.filter(
            is_between(F.col("window_start"), self.start, last_start)
        )

    def activity(self, rows: DataFrame) -> BacklogActivity:
        """Find the windows with rows. This runs one job, which reads nothing but `ts`."""
        starts = self.assign(rows.select("ts")).select("window_start").distinct()
        count, last = starts.agg(
            F.count("*"), F.unix_micros(F.max("window_start"))
        ).first()
        return BacklogActivity(count, from_micros(last))

    def workload(self, rows: DataFrame) -> DataFrame:
        """One row per window, empty ones too, with the number of its rows and outlets."""
        calendar = rows.sparkSession.range(self.windows).select(
            (F.col("id") + 1).alias("window_no"),
            period_start(F.col("id"), self.grid.length, self.start).alias(
                "window_start"
            ),
        )
        work = (
            self.assign(rows)
            .groupBy("window_start")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("outlet_id").alias("outlets"),
            )
        )
        return (
            calendar.join(work, "window_start", "left")
            .select("window_no", *iso_bounds(self.grid.length), "row_count", "outlets")
            .fillna(0)
        )


def boundary_differences(
    rows: DataFrame, length: timedelta = HALF_HOUR, origin: datetime = EPOCH
) -> DataFrame:
    """The outlet windows whose count depends on whether a window includes its end."""
    before_end = F.col("ts") < shift_timestamp("window_start", length)
    return (
        WindowGrid(length, origin, include_end=True)
        .assign(rows)
        .groupBy("window_start", "outlet_id")
        .agg(
            F.count_if(before_end).alias("half_open_count"),
            F.count("*").alias("inclusive_count"),
        )
        .filter("half_open_count != inclusive_count")
    )
