"""Queries for scheduled catch-up jobs, checkpointing and retention."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.instants import timestamp_literal
from tillroll.operators.facets import window_totals
from tillroll.operators.job_records import mark_latest
from tillroll.operators.orders import first_events
from tillroll.operators.retention import purge_cutoff, preview_purge
from tillroll.operators.shapes import COMBINATION, FACET, SummaryShape
from tillroll.plans.catchup import (
    RUN_REPORT_SCHEMA,
    CatchupJob,
    JobProgress,
    run_catchup,
    run_jobs,
)
from tillroll.plans.job_log import JOB_LOG_SCHEMA, insert_records, upsert_checkpoints
from tillroll.plans.stores import checkpoint_store, summary_store, transaction_store
from tillroll.queries.common import (
    AS_OF,
    create_target_store,
    scratch_path,
    load_backlog,
    with_json_entries,
    create_working_copy,
)
from tillroll.sources import mongodb
from tillroll.sources.document_files import DocumentFiles
from tillroll.sources.exports import write_documents
from tillroll.sources.scratch import materialise
from tillroll.sources.store import DayStore
from tillroll.sources.tables import create_literal_df, read_table

log = logging.getLogger(__name__)

INTERRUPTED_AT = datetime(2024, 4, 5, tzinfo=UTC)
SCHEDULE_START = datetime(2024, 3, 1, tzinfo=UTC)
SCHEDULE = (
    datetime(2024, 3, 15, 0, 5, tzinfo=UTC),
    datetime(2024, 3, 29, 0, 5, tzinfo=UTC),
    datetime(2024, 4, 12, 0, 5, tzinfo=UTC),
)
LAST_PROCESSED_WINDOW = datetime(2024, 4, 11, 12, tzinfo=UTC)


def facet_catchup_run(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the facet job from the stored checkpoint and return the written summaries."""
    return with_json_entries(
        _run_catchup(
            FACET, spark, data_dir, _seeded_checkpoint_store(spark, data_dir), now
        )
    )


def combination_catchup_run(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the combination job from the stored checkpoint and return the written summaries."""
    return _run_catchup(
        COMBINATION, spark, data_dir, _seeded_checkpoint_store(spark, data_dir), now
    )


def document_catchup_run(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the combination job directly on JSON Lines files, purge expired documents and return the summaries."""
    files = write_documents(
        read_table(spark, data_dir, "transaction_docs"),
        scratch_path(spark, "documents"),
    )
    target = create_target_store(spark, COMBINATION)
    run_catchup(
        COMBINATION,
        DocumentFiles(spark, files.path),
        target,
        _seeded_checkpoint_store(spark, data_dir),
        now,
    )
    return target.read()


def first_run_without_checkpoint(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the facet job without a checkpoint, so it defaults to the start of the previous hour."""
    return with_json_entries(
        _run_catchup(FACET, spark, data_dir, _empty_checkpoint_store(spark), now)
    )


def catchup_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    interrupted_at: datetime = INTERRUPTED_AT,
    now: datetime = AS_OF,
) -> DataFrame:
    """Simulate a facet job failure between the write and the checkpoint commit, then rerun the job twice.

    Returns the target's per-window totals, which show that each window is stored exactly once.
    """
    source = create_working_copy(spark, data_dir)
    target = create_target_store(spark, FACET)
    checkpoints = _seeded_checkpoint_store(spark, data_dir)

    def create_job() -> CatchupJob:
        return CatchupJob(
            FACET,
            summary_store(spark, target.path, FACET),
            checkpoint_store(spark, checkpoints.path),
        )

    def list_output_files() -> set[str]:
        return {*target.read().inputFiles(), *checkpoints.read().inputFiles()}

    interrupted_job = create_job()
    interrupted_job.write(
        source, interrupted_job.backlog(interrupted_job.position(), interrupted_at)
    )
    run_jobs(source, [create_job()], now)
    files_after_recovery = list_output_files()
    run_jobs(source, [create_job()], now)
    if list_output_files() != files_after_recovery:
        raise RuntimeError(
            "a run without new windows changed the target or the checkpoint"
        )
    return window_totals(target.read())


def scheduled_runs_growing_source(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SCHEDULE_START,
    schedule: Sequence[datetime] = SCHEDULE,
) -> DataFrame:
    """Run the combination job at each scheduled time on the orders that have arrived by then.

    Windows are never reprocessed, so orders that arrive after their window was processed are not counted.
    """
    source = transaction_store(spark, scratch_path(spark, "transactions"))
    job = CatchupJob(
        COMBINATION,
        create_target_store(spark, COMBINATION),
        _empty_checkpoint_store(spark),
        include_end=False,
    )
    job.save(JobProgress(start))
    pending_orders = materialise(
        first_events(read_table(spark, data_dir, "order_events"))
    )
    for now in schedule:
        has_arrived = F.col("arrived_at") <= timestamp_literal(now)
        source.append(pending_orders.filter(has_arrived))
        pending_orders = pending_orders.filter(~has_arrived)
        run_jobs(source, [job], now, retention_days=None)
    return job.target.read()


def run_both_rollups(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run both jobs on a shared source and purge it once, like `tillroll run`. Return one report row per job."""
    jobs = [
        CatchupJob(
            shape,
            create_target_store(spark, shape),
            _seeded_checkpoint_store(spark, data_dir),
        )
        for shape in (FACET, COMBINATION)
    ]
    reports = run_jobs(create_working_copy(spark, data_dir), jobs, now)
    return create_literal_df(
        spark, [asdict(report) for report in reports], RUN_REPORT_SCHEMA
    )


def live_store_catchup_run(
    spark: SparkSession,
    data_dir: str,
    shape: SummaryShape = COMBINATION,
    now: datetime = AS_OF,
) -> DataFrame:
    """Run a catch-up job on document collections and return the written summaries.

    If the session has a MongoDB URI configured, the tables are copied into new collections in the
    `tillroll` database. Otherwise, the job falls back to JSON file stores and uses no database.
    """
    if spark.conf.get(mongodb.URI_SETTING, None):
        prefix = f"tillroll.{uuid.uuid4().hex}"
        source = mongodb.Collection.of_transactions(spark, f"{prefix}_transactions")
        checkpoints = mongodb.Collection.of_checkpoints(spark, f"{prefix}_checkpoints")
        target = mongodb.Collection(spark, f"{prefix}_summaries", shape.schema)
    else:
        log.warning(
            "%s is not set, so JSON files take the place of the database",
            mongodb.URI_SETTING,
        )
        source = transaction_store(spark, scratch_path(spark, "transactions"), "json")
        checkpoints = checkpoint_store(
            spark, scratch_path(spark, "checkpoints"), "json"
        )
        target = create_target_store(spark, shape, "json")
    source.upsert(read_table(spark, data_dir, "transactions"), ["order_id"])
    checkpoints.upsert(read_table(spark, data_dir, "job_details"), ["job_id"])
    run_catchup(shape, source, target, checkpoints, now)
    return target.read()


def pending_windows(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """List the windows the next run would process, with their row and outlet counts."""
    return load_backlog(spark, data_dir, now).workload(
        read_table(spark, data_dir, "transactions")
    )


def retention_report(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Dry-run the next purge and report what it would delete and retain per outlet."""
    transactions = read_table(spark, data_dir, "transactions")
    activity = load_backlog(spark, data_dir, now).activity(transactions)
    return preview_purge(transactions, purge_cutoff(activity.last_start))


def retention_purge(
    spark: SparkSession, data_dir: str, window_start: datetime = LAST_PROCESSED_WINDOW
) -> DataFrame:
    """Purge transactions that are expired as of `window_start` and return the retained rows."""
    store = create_working_copy(spark, data_dir)
    log.info("purged %d transactions", store.delete_through(purge_cutoff(window_start)))
    return store.read()


def checkpoint_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending saves into the checkpoint store and return every record with its outcome."""
    return upsert_checkpoints(
        _seeded_checkpoint_store(spark, data_dir),
        read_table(spark, data_dir, "job_saves"),
    )


def job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert pending saves into the job log and return the log, flagging the record a run would resume from."""
    log_store = DayStore(spark, scratch_path(spark, "job-log"), JOB_LOG_SCHEMA)
    log_store.append(read_table(spark, data_dir, "job_details"))
    rejected = insert_records(log_store, read_table(spark, data_dir, "job_saves"))
    rejected.write.parquet(scratch_path(spark, "rejected-inserts"))
    return mark_latest(log_store.read())


def _run_catchup(
    shape: SummaryShape,
    spark: SparkSession,
    data_dir: str,
    checkpoints: DayStore,
    now: datetime,
) -> DataFrame:
    target = create_target_store(spark, shape)
    run_catchup(shape, create_working_copy(spark, data_dir), target, checkpoints, now)
    return target.read()


def _empty_checkpoint_store(spark: SparkSession) -> DayStore:
    return checkpoint_store(spark, scratch_path(spark, "checkpoints"))


def _seeded_checkpoint_store(spark: SparkSession, data_dir: str) -> DayStore:
    store = _empty_checkpoint_store(spark)
    store.append(read_table(spark, data_dir, "job_details"))
    return store
