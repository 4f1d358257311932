"""End-to-end CLI tests, from loading a source to reading its summaries."""

import json
from pathlib import Path

import pytest

from tests.odd_tables import write_tables
from tests.support import (
    another_run,
    assert_rows,
    at,
    list_data_files,
    make_event,
    events,
    iso,
    payment,
    transactions,
)
from tillroll.cli import EXIT_INVALID_SETTINGS, EXIT_FAILURE, main
from tillroll.schema import DOCUMENT_KEYS
from tillroll.sources.store import DayStore


@pytest.fixture
def command(spark, tmp_path):
    """Provide a CLI runner that expands @ to `tmp_path` and returns the exit code."""
    payments = [payment(at(-20)), payment(at(30)), payment(at(days=-3))]
    write_tables(tmp_path, transactions=payments, job_details=[("earlier", at(-30))])

    def run(line):
        try:
            return main(
                [arg.replace("@", str(tmp_path)) for arg in line.split()], spark
            )
        except SystemExit as exc:
            return exc.code

    return run


LOAD_COMMAND = "load transactions --input @/transactions.parquet --store @/source"
RUN_COMMAND = "run --source @/source --facet @/facets @/saved"


def test_both_jobs_run_with_separate_stores(spark, tmp_path, command, capsys):
    with another_run():
        assert [command(LOAD_COMMAND), command(LOAD_COMMAND)] == [0, 0]
    assert (
        command("load checkpoints --input @/job_details.parquet --store @/saved") == 0
    )
    settings = f"--target-format json --now {iso(at(100))} --window-minutes 45 --retention-days 2"
    assert (
        command(f"{RUN_COMMAND} --combination @/combinations @/saved-too {settings}")
        == 0
    )

    facet_report, combination_report = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert (
        facet_report["job"],
        facet_report["summaries"],
        facet_report["new_checkpoint"],
    ) == ("facet", 2, at(60).isoformat())
    assert (combination_report["summaries"], combination_report["new_checkpoint"]) == (
        1,
        at(90).isoformat(),
    )
    assert facet_report["purged"] == combination_report["purged"] == 1
    summaries_df = DayStore.open(spark, str(tmp_path / "facets")).read()
    assert_rows(summaries_df.select("endTime"), [(iso(at(15)),), (iso(at(60)),)])

    assert command("unused @/source") == 0
    [unused_path] = capsys.readouterr().out.split()
    assert facet_report["left_on_disk"] == {unused_path: 1}
    assert Path(unused_path).exists()


@pytest.mark.parametrize(
    "line",
    [
        f"{RUN_COMMAND} --window-minutes 0",
        f"{RUN_COMMAND} --retention-days -1",
        f"{RUN_COMMAND} --now 2024-01-31T12:40:00",
        f"{RUN_COMMAND} --target-format csv",
        f"{RUN_COMMAND} --combination @/combinations @/saved",
        "run --source @/source --facet @/source/facets @/saved",
        "run --source @/misspelled --facet @/facets @/saved",
        "run --source @/misspelled --plain-source --facet @/facets @/saved",
        "run --source @/transactions.parquet --facet @/facets @/saved",
        "run --source @/source",
        f"{RUN_COMMAND} --target-format mongodb",
        "unused @/source",
    ],
)
def test_invalid_settings_are_rejected_before_any_write(tmp_path, command, line):
    (tmp_path / "source").mkdir()
    paths_before = set(tmp_path.rglob("*"))
    assert command(line) == EXIT_INVALID_SETTINGS
    assert set(tmp_path.rglob("*")) == paths_before


def test_failed_run_exits_with_error_and_does_not_advance_checkpoint(
    spark, tmp_path, command
):
    command(LOAD_COMMAND)
    for file in list_data_files(tmp_path / "source"):
        file.write_text("damage that is made up for the test")
    assert command(f"{RUN_COMMAND} --now {iso(at(100))}") == EXIT_FAILURE
    assert_rows(
        DayStore.open(spark, str(tmp_path / "saved")).read(), [("facet", at(), None)]
    )


def test_backfill_populates_target_and_run_with_different_shape_is_rejected(
    spark, tmp_path, command
):
    command(LOAD_COMMAND)
    assert (
        command(
            f"backfill combination --source @/source --target @/facets --origin {iso(at(10))}"
        )
        == 0
    )
    start_times_df = (
        DayStore.open(spark, str(tmp_path / "facets")).read().select("startTime")
    )
    assert_rows(
        start_times_df, [(iso(start),) for start in (at(-20), at(10), at(-20, days=-3))]
    )
    assert command(RUN_COMMAND) == EXIT_INVALID_SETTINGS


@pytest.mark.parametrize("source", ["@/source --no-purge", "@/sparse --plain-source"])
def test_missing_source_columns_are_read_as_null(spark, tmp_path, command, source):
    transactions(spark, [payment(at(29))]).drop("cic", "sty").write.parquet(
        str(tmp_path / "sparse")
    )
    assert command("load transactions --input @/sparse --store @/source") == 0
    assert (
        command(f"run --source {source} --facet @/facets @/saved --now {iso(at(100))}")
        == 0
    )
    entries_df = (
        DayStore.open(spark, str(tmp_path / "facets"))
        .read()
        .selectExpr("inline(paymentTransactions)")
    )
    assert_rows(entries_df, [("INR", "ECOM", [("IN", 1)], None, None)])


def test_ingest_loads_exports_and_quarantines_invalid_lines(spark, tmp_path, command):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "monday").write_text(
        json.dumps({"_id": "a", "_ts": iso(at()), "or": "shop"}) + "\n{}"
    )
    assert (
        command("ingest --exports @/exports --store @/source --quarantine @/quarantine")
        == 0
    )
    source_df, quarantine_df = (
        DayStore.open(spark, str(tmp_path / name)).read()
        for name in ("source", "quarantine")
    )
    assert_rows(source_df.select("order_id", "ts", "outlet_id"), [("a", at(), "shop")])
    assert_rows(quarantine_df, [(2, f"file:{tmp_path}/exports/monday", "{}", "bad_id")])


def test_stream_processes_available_events_and_terminates(spark, tmp_path, command):
    events(
        spark, [make_event(1, at(1), "a", at(1)), make_event(2, at(15), "b", at(15))]
    ).write.parquet(str(tmp_path / "events"))
    path_args = (
        "--events @/events --target @/live --refused @/refused --progress @/progress"
    )
    assert (
        command(f"stream facet {path_args} --window-minutes 10 --wait-minutes 5") == 0
    )
    assert_rows(
        DayStore.open(spark, str(tmp_path / "live")).read().select("endTime"),
        [(iso(at(10)),)],
    )


def test_backfill_since_skips_partial_first_window(spark, tmp_path, command):
    source_args = "--source @/transactions.parquet --plain-source"
    assert (
        command(
            f"backfill facet {source_args} --target @/facets --since {iso(at(-25))}"
        )
        == 0
    )
    assert_rows(
        DayStore.open(spark, str(tmp_path / "facets")).read().select("startTime"),
        [(iso(at(30)),)],
    )


def test_backfill_splits_null_key_entries_and_accepts_document_keys_as_columns(
    spark, tmp_path, command
):
    documents_df = transactions(spark, [payment(at(), cha=None)]).withColumnsRenamed(
        DOCUMENT_KEYS
    )
    documents_df.write.parquet(str(tmp_path / "stored"))
    assert (
        command(
            "backfill facet --source @/stored --plain-source --target @/facets --split-entries"
        )
        == 0
    )
    summaries_df = spark.read.parquet(str(tmp_path / "facets"))
    assert_rows(
        summaries_df.selectExpr("outletId", "size(paymentTransactions)"), [("shop", 3)]
    )


def test_purge_reports_deleted_row_count(command, capsys):
    command(LOAD_COMMAND)
    assert command(f"purge @/source --through {iso(at(-20))}") == 0
    assert json.loads(capsys.readouterr().out) == {"purged": 2, "left_on_disk": {}}


def test_query_writes_result_and_fails_if_output_exists(spark, tmp_path, command):
    line = "query field_completeness --data @ --output @/report"
    assert [command(line), command(line)] == [0, EXIT_FAILURE]
    assert spark.read.parquet(str(tmp_path / "report")).count() == 2
