"""Apply batches of save requests to a stored set of checkpoint records."""

import logging

from pyspark.sql import DataFrame

from tillroll.operators.job_records import (
    select_new_records,
    upsert_records,
    with_job_ids,
)
from tillroll.schema import JOB_RECORD, LONG, build_schema
from tillroll.sources.interfaces import Store
from tillroll.sources.scratch import materialise
from tillroll.sources.store import DayStore

log = logging.getLogger(__name__)

# `save_id` identifies the request that inserted the record, and is null for pre-existing records.
JOB_LOG_SCHEMA = build_schema(JOB_RECORD, save_id=LONG)


def upsert_checkpoints(store: Store, save_requests: DataFrame) -> DataFrame:
    """Upsert end times by job id (last write wins), and return all records with their `outcome`."""
    records = materialise(upsert_records(store.read(), save_requests))
    store.upsert(records.filter("outcome != 'untouched'"), ["job_id"])
    return (
        store.read()
        .select(*JOB_RECORD.names)
        .join(records.select("job_id", "outcome"), "job_id")
    )


def insert_records(job_log: DayStore, save_requests: DataFrame) -> DataFrame:
    """Append the first save request for each new job id to the log, and return the rejected requests."""
    job_log.append(select_new_records(job_log.read(), save_requests))
    rejected_df = with_job_ids(save_requests).join(
        job_log.read(), ["save_id", "job_id"], "left_anti"
    )
    log.info("rejected %d inserts whose id was taken", rejected_df.count())
    return rejected_df
