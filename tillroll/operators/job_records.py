"""Operations on checkpoint records (`job_id`, `end_time`) and save requests ordered by `save_id`."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.instants import from_micros


class JobRecord(NamedTuple):
    """A checkpoint holding the end time of the last window that a run processed."""

    job_id: str
    end_time: datetime


def get_latest_record(records: DataFrame) -> JobRecord | None:
    """Return the record to resume from: the one with the latest end time, breaking ties by smallest id."""
    with_end_time = records.filter("end_time IS NOT NULL").select(
        "job_id", F.unix_micros("end_time").alias("at")
    )
    row = with_end_time.orderBy(F.desc("at"), "job_id").first()
    return JobRecord(row.job_id, from_micros(row.at)) if row else None


def get_resume_time(records: DataFrame) -> datetime | None:
    """Return the end time of the latest record, or None if there is none."""
    latest = get_latest_record(records)
    return latest.end_time if latest else None


def mark_latest(records: DataFrame) -> DataFrame:
    """Add `is_latest`, which is true for the one record that a run would resume from."""
    latest = get_latest_record(records)
    return records.withColumn(
        "is_latest", F.col("job_id") == latest.job_id if latest else F.lit(False)
    )


def with_job_ids(saves: DataFrame) -> DataFrame:
    """Derive missing job ids from `save_id`, so that replaying a save does not create a duplicate record."""
    generated_id = F.concat(F.lit("save-"), F.col("save_id").cast("string"))
    return saves.withColumn("job_id", F.coalesce("job_id", generated_id))


def upsert_records(records: DataFrame, saves: DataFrame) -> DataFrame:
    """Upsert `saves` in order and return each record with its `outcome`. Empty saves are ignored."""
    latest_saves = (
        with_job_ids(saves.dropna(how="all", subset=["job_id", "end_time"]))
        .groupBy("job_id")
        .agg(F.max(F.struct("save_id", "end_time")).alias("save"))
    )
    stored = records.select("job_id", F.struct("end_time").alias("stored"))
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("save"), "untouched")
        .otherwise("updated")
    )
    end_time = F.when(F.isnull("save"), F.col("stored.end_time")).otherwise(
        F.col("save.end_time")
    )
    return stored.join(latest_saves, "job_id", "full").select(
        "job_id", end_time.alias("end_time"), outcome.alias("outcome")
    )


def select_new_records(records: DataFrame, saves: DataFrame) -> DataFrame:
    """Return the first save for each job id that is not yet stored, for an insert-only write."""
    first_saves = (
        with_job_ids(saves)
        .groupBy("job_id")
        .agg(
            F.min_by("end_time", "save_id").alias("end_time"),
            F.min("save_id").alias("save_id"),
        )
    )
    return first_saves.join(records.select("job_id"), "job_id", "left_anti")
