"""Scheduled catch-up job: summarise every window completed since the checkpoint, then purge expired rows.

All pending windows are processed in a single Spark plan, with the window as a grouping key.
A run has three atomic steps and can be safely interrupted at any point:

1. Write the summaries, overwriting any for the same windows, so that a retry creates no duplicates.
2. Save the checkpoint, together with the cutoff of the pending purge.
3. Purge the source and clear the pending cutoff.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import functions as F

from tillroll.functions.instants import HALF_HOUR, from_micros
from tillroll.operators.retention import RETENTION_DAYS, purge_cutoff
from tillroll.operators.shapes import SummaryShape
from tillroll.operators.windows import Backlog
from tillroll.schema import CHECKPOINT, TIMESTAMP, LONG, STRING, build_schema
from tillroll.sources.interfaces import Source, Store
from tillroll.sources.tables import create_literal_df

log = logging.getLogger(__name__)

RUN_REPORT_SCHEMA = build_schema(
    job=STRING,
    windows=LONG,
    windows_with_rows=LONG,
    summaries=LONG,
    new_checkpoint=TIMESTAMP,
    purge_cutoff=TIMESTAMP,
    purged=LONG,
)


class JobProgress(NamedTuple):
    """A job's checkpoint time and the cutoff of its pending purge, if any."""

    end_time: datetime | None
    purge_due: datetime | None = None


@dataclass(frozen=True)
class RunReport:
    """Metrics for one job run. `left_on_disk` maps purged files remaining from earlier runs to their row counts."""

    job: str
    windows: int
    windows_with_rows: int
    summaries: int
    new_checkpoint: datetime
    purge_cutoff: datetime | None
    purged: int = 0
    left_on_disk: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class CatchupJob:
    """Keeps the summaries of one shape up to date. Each job needs its own target and checkpoint store.

    With `include_end`, a transaction exactly on a window boundary counts in both adjacent windows.
    """

    shape: SummaryShape
    target: Store
    checkpoints: Store
    window_length: timedelta = HALF_HOUR
    include_end: bool = True

    def position(self) -> JobProgress:
        """Read the job's progress from the checkpoint store. Both fields are None if the store is missing or empty."""
        max_exprs = (F.unix_micros(F.max(name)) for name in JobProgress._fields)
        return JobProgress(
            *map(from_micros, self.checkpoints.read().agg(*max_exprs).first())
        )

    def save(self, progress: JobProgress) -> None:
        """Upsert this job's checkpoint record."""
        record = {"job_id": self.shape.name, **progress._asdict()}
        self.checkpoints.upsert(
            create_literal_df(self.checkpoints.spark, [record], CHECKPOINT), ["job_id"]
        )

    def backlog(self, progress: JobProgress, now: datetime) -> Backlog:
        """Return the pending windows. The first run checkpoints its start time, so that a retry skips no windows."""
        backlog = Backlog.since(
            progress.end_time, now, self.window_length, self.include_end
        )
        if progress.end_time is None:
            self.save(JobProgress(backlog.start))
        return backlog

    def write(self, source: Source, backlog: Backlog) -> int:
        """Write the backlog's summaries without updating the checkpoint, and return the number written."""
        windowed_df = backlog.assign(source.read(backlog.start, backlog.end))
        summaries = self.shape.summarise(windowed_df, self.window_length)
        return self.target.replace_range(summaries, backlog.start, backlog.end)

    def advance(
        self, source: Source, now: datetime, retention_days: int | None
    ) -> RunReport:
        """Write the summaries and save the checkpoint. The caller is responsible for the purge."""
        progress = self.position()
        backlog = self.backlog(progress, now)
        if not backlog.windows:
            log.info(
                "%s: no window has finished since %s", self.shape.name, backlog.start
            )
            return RunReport(
                self.shape.name, 0, 0, 0, backlog.start, progress.purge_due
            )
        windows_with_rows, last_active_start = backlog.activity(
            source.read(backlog.start, backlog.end)
        )
        summary_count = self.write(source, backlog) if windows_with_rows else 0
        cutoff = purge_cutoff(last_active_start, retention_days) or progress.purge_due
        self.save(JobProgress(backlog.end, cutoff))
        log.info(
            "%s: %d of %d windows held transactions",
            self.shape.name,
            windows_with_rows,
            backlog.windows,
        )
        return RunReport(
            self.shape.name,
            backlog.windows,
            windows_with_rows,
            summary_count,
            backlog.end,
            cutoff,
        )


def run_jobs(
    source: Source | Store,
    jobs: Sequence[CatchupJob],
    now: datetime,
    retention_days: int | None = RETENTION_DAYS,
) -> list[RunReport]:
    """Run several jobs over one source, and purge it only after all have saved their checkpoints.

    The cutoff is `retention_days` before the start of the last non-empty window. If all windows are
    empty, nothing is purged, unless a purge is still pending from an interrupted run. If
    `retention_days` is None, the source is not modified.
    """
    if retention_days is not None and retention_days < 0:
        raise ValueError(
            f"retention_days must not be negative, but is {retention_days}"
        )
    reports = [job.advance(source, now, retention_days) for job in jobs]
    pending_purges = [
        (job, report)
        for job, report in zip(jobs, reports, strict=True)
        if report.purge_cutoff
    ]
    if retention_days is None or not pending_purges:
        return reports
    cutoff = min(report.purge_cutoff for _, report in pending_purges)
    purged_count = source.delete_through(cutoff)
    log.info("purged %d transactions at or before %s", purged_count, cutoff)
    for job, report in pending_purges:
        job.save(JobProgress(report.new_checkpoint))
    if stale_files := source.leftovers():
        log.warning(
            "%d rows that earlier runs wrote are still on disk, in %d places",
            sum(stale_files.values()),
            len(stale_files),
        )
    return [
        replace(
            report, purge_cutoff=cutoff, purged=purged_count, left_on_disk=stale_files
        )
        for report in reports
    ]


def run_catchup(
    shape: SummaryShape,
    source: Store,
    target: Store,
    checkpoints: Store,
    now: datetime,
    window_length: timedelta = HALF_HOUR,
    retention_days: int | None = RETENTION_DAYS,
) -> RunReport:
    """Run the catch-up job for one shape: summarise, save the checkpoint and purge."""
    job = CatchupJob(shape, target, checkpoints, window_length)
    return run_jobs(source, [job], now, retention_days)[0]
