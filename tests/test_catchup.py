"""End-to-end tests for catch-up jobs: checkpoints, purges, reruns and crash recovery."""

from datetime import timedelta

import pytest

from tests.support import (
    T0,
    TICK,
    assert_rows,
    at,
    list_data_files,
    iso,
    payment,
    stop_before_commit,
    create_df,
    transactions,
)
from tillroll.operators.job_records import mark_latest
from tillroll.operators.shapes import COMBINATION, FACET
from tillroll.plans.catchup import (
    CatchupJob,
    JobProgress,
    RunReport,
    run_catchup,
    run_jobs,
)
from tillroll.plans.job_log import JOB_LOG_SCHEMA, insert_records, upsert_checkpoints
from tillroll.plans.stores import checkpoint_store, summary_store, transaction_store
from tillroll.schema import JOB_RECORD, JOB_SAVE
from tillroll.sources.store import DayStore

NOW = at(100, seconds=1)


class Deployment:
    """Stores for one test deployment. Each access reopens them to simulate a process restart."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, path

    @property
    def source(self):
        return transaction_store(self.spark, f"{self.path}/source")

    def job(self, shape=FACET, **settings):
        target = summary_store(self.spark, f"{self.path}/{shape.name}/target", shape)
        return CatchupJob(
            shape,
            target,
            checkpoint_store(self.spark, f"{self.path}/{shape.name}/saved"),
            **settings,
        )

    def receive(self, *payments):
        self.source.append(transactions(self.spark, payments))

    def run(self, now=NOW, shape=FACET, **settings):
        job = self.job(shape)
        return run_catchup(
            shape, self.source, job.target, job.checkpoints, now, **settings
        )

    def starts(self, shape=FACET):
        return sorted(row.startTime for row in self.job(shape).target.read().collect())


@pytest.fixture
def site(spark, tmp_path):
    return Deployment(spark, tmp_path)


@pytest.mark.parametrize("shape", [FACET, COMBINATION], ids=lambda shape: shape.name)
def test_first_run_summarises_checkpoints_and_purges_and_rerun_is_noop(site, shape):
    retained = [
        payment(at(-1)),
        payment(at(29)),
        payment(at(31)),
        payment(at(95)),
        payment(None),
    ]
    site.receive(*retained, {"order_id": "old", "ts": at(days=-30)})
    assert site.run(shape=shape) == RunReport(
        shape.name, 3, 2, 2, at(90), at(30, days=-30), 1
    )
    assert site.starts(shape) == [iso(T0), iso(at(30))]
    assert site.job(shape).position() == JobProgress(at(90))
    assert_rows(site.source.read(), retained)

    files_before = list_data_files(site.path)
    assert site.run(shape=shape) == RunReport(shape.name, 0, 0, 0, at(90), None, 0)
    assert list_data_files(site.path) == files_before


@pytest.mark.parametrize(
    "payments",
    [[], [payment(at(-1)), payment(at(days=-40))]],
    ids=["empty", "too early"],
)
def test_empty_windows_advance_checkpoint_without_writing_or_purging(site, payments):
    site.receive(*payments)
    assert site.run() == RunReport("facet", 3, 0, 0, at(90), None, 0)
    assert site.job().position() == JobProgress(at(90))
    assert not site.job().target.exists()
    assert_rows(site.source.read(), payments)


def test_windows_start_at_max_checkpoint_and_purge_cutoff_uses_last_non_empty_window(
    spark, site
):
    start = at(10, milliseconds=123)
    site.job().checkpoints.append(
        create_df(spark, JOB_RECORD, [("a", at(-60)), ("b", start), ("c", None)])
    )
    cutoff = start - timedelta(days=30)
    retained = [payment(at(39)), payment(cutoff + TICK)]
    site.receive(*retained, payment(cutoff))
    assert site.run() == RunReport(
        "facet", 3, 1, 1, start + timedelta(minutes=90), cutoff, 1
    )
    assert site.starts() == ["2024-01-31T11:10:00.123Z"]
    assert_rows(site.source.read(), retained)


def test_non_empty_window_without_summaries_still_triggers_purge(site):
    site.receive(payment(at(1), sloc=None, cic=None, sty=None), payment(at(days=-30)))
    assert site.run() == RunReport("facet", 3, 1, 0, at(90), at(days=-30), 1)


def test_window_length_and_retention_are_configurable(site):
    site.receive(payment(at(50)), payment(at(days=-2)))
    report = site.run(window_length=timedelta(minutes=45), retention_days=2)
    assert report == RunReport("facet", 2, 1, 1, at(90), at(45, days=-2), 1)
    with pytest.raises(ValueError, match="negative"):
        site.run(retention_days=-1)


def test_spark_job_count_does_not_grow_with_backlog(spark, tmp_path):
    def count_spark_jobs(num_windows):
        site = Deployment(spark, tmp_path / str(num_windows))
        site.receive(*(payment(at(30 * i + 1)) for i in range(num_windows)))
        site.job().save(JobProgress(T0))
        spark.sparkContext.setJobGroup(f"backlog of {num_windows}", "")
        assert site.run(at(30 * num_windows + 1)).summaries == num_windows
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"backlog of {num_windows}"
            )
        )

    assert 0 < count_spark_jobs(500) <= count_spark_jobs(2)


def test_later_runs_do_not_rewrite_existing_summaries(site):
    site.receive(payment(at(90)))
    site.run()
    first_run_files = set(site.job().target.read().inputFiles())
    site.receive(payment(at(5)), payment(at(130)))
    site.run(at(151))
    assert site.starts() == [iso(at(60)), iso(at(90)), iso(at(120))]
    assert first_run_files < set(site.job().target.read().inputFiles())


@pytest.mark.parametrize(
    ("step", "checkpoint"),
    [(2, T0), (3, T0), (4, at(90)), (5, at(90))],
    ids=["write", "checkpoint", "purge", "settle"],
)
def test_delayed_restart_after_crash_causes_no_data_loss_or_duplicates(
    site, step, checkpoint
):
    retained = [payment(at(29)), payment(at(29), cur="USD"), payment(at(31))]
    site.receive(*retained, payment(at(days=-31)))
    with stop_before_commit(step):
        site.run()
    assert site.job().position().end_time == checkpoint
    site.run(at(301))
    assert site.starts() == [iso(T0), iso(T0), iso(at(30))]
    assert site.job().position() == JobProgress(at(300))
    assert_rows(site.source.read(), retained)


def test_source_is_purged_only_after_both_jobs_commit(site):
    site.receive(payment(at(29)), payment(at(days=-31)))
    jobs = [site.job(FACET), site.job(COMBINATION)]
    with stop_before_commit(under=jobs[1].target.path):
        run_jobs(site.source, jobs, NOW)
    assert site.source.read().count() == 2

    committed_files = list_data_files(jobs[0].target.path)
    reports = run_jobs(site.source, jobs, NOW)
    assert [(report.summaries, report.purged) for report in reports] == [(0, 1), (1, 1)]
    assert list_data_files(jobs[0].target.path) == committed_files


RECORDS = [("kept", at(1)), ("moved", at(9))]
WRITES = [(4, "moved", None), (3, "moved", at(3)), (5, None, at(9)), (6, None, None)]
WRITES += [(8, "new", at(2)), (7, "new", at(7))]


def test_checkpoint_upsert_keeps_last_write_per_id_and_is_atomic(spark, tmp_path):
    store = checkpoint_store(spark, str(tmp_path))
    store.append(create_df(spark, JOB_RECORD, RECORDS))
    writes_df = create_df(spark, JOB_SAVE, WRITES)
    with stop_before_commit():
        upsert_checkpoints(store, writes_df)
    assert_rows(store.read().select(*JOB_RECORD.names), RECORDS)

    expected = [("kept", at(1), "untouched"), ("moved", None, "updated")]
    expected += [("save-5", at(9), "inserted"), ("new", at(2), "inserted")]
    assert_rows(upsert_checkpoints(store, writes_df), expected)
    upsert_checkpoints(store, writes_df)
    assert_rows(store.read().select(*JOB_RECORD.names), [row[:2] for row in expected])


def test_job_log_keeps_first_record_per_id(spark, tmp_path):
    job_log = DayStore(spark, str(tmp_path), JOB_LOG_SCHEMA)
    job_log.append(create_df(spark, JOB_RECORD, RECORDS))
    for _ in range(2):
        assert_rows(
            insert_records(job_log, create_df(spark, JOB_SAVE, WRITES)).select(
                "save_id"
            ),
            [(3,), (4,), (8,)],
        )
    expected = [
        ("kept", at(1), None, False),
        ("moved", at(9), None, True),
        ("new", at(7), 7, False),
    ]
    assert_rows(
        mark_latest(job_log.read()),
        [*expected, ("save-5", at(9), 5, False), ("save-6", None, 6, False)],
    )
