"""Tests for catch-up runs and loads that read JSON Lines files directly. The malformed lines are synthetic."""

import gzip
import json
from pathlib import Path

import pytest

from tests.support import TICK, assert_rows, at, iso, rows, stop_during_swap
from tillroll.cli import EXIT_INVALID_SETTINGS, main
from tillroll.plans.ingest import REJECTED_LINE_SCHEMA, load_exports
from tillroll.plans.stores import transaction_store
from tillroll.sources.document_files import DocumentFiles
from tillroll.sources.exports import ExportFolder
from tillroll.sources.store import DayStore

CUTOFF = at(days=-30)


def make_json_line(order_id, ts, **fields):
    return json.dumps({"_id": order_id, "_ts": ts and iso(ts), "or": "shop"} | fields)


def write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return path


def run(spark, tmp_path, *extra_args):
    path_args = [
        "--source",
        tmp_path / "files",
        "--combination",
        tmp_path / "target",
        tmp_path / "saved",
    ]
    return main(["run", *map(str, path_args), "--now", iso(at(61)), *extra_args], spark)


def test_run_summarises_files_and_purges_expired_lines(spark, tmp_path, capsys):
    retained_lines = [
        make_json_line("a", at(1), cur="EUR"),
        '{"cut off',
        make_json_line("b", CUTOFF + TICK),
        make_json_line("undated", None),
        "",
    ]
    mixed_file = write(
        tmp_path / "files" / "1 [first].jsonl",
        retained_lines[0],
        make_json_line("old", CUTOFF),
        *retained_lines[1:],
    )
    recent_file = write(
        tmp_path / "files" / "2.jsonl",
        make_json_line("a", at(2), cur="USD"),
        make_json_line("undated", at(2)),
    )
    mtime_before = recent_file.stat().st_mtime_ns
    assert [run(spark, tmp_path, "--source-format", "documents") for _ in range(2)] == [
        0,
        0,
    ]

    report, rerun_report = map(json.loads, capsys.readouterr().out.splitlines())
    assert (
        report["summaries"],
        report["purged"],
        report["unusable_lines"],
        rerun_report["summaries"],
    ) == (1, 1, 2, 0)
    summaries_df = spark.read.parquet(str(tmp_path / "target")).drop("epoch_day")
    assert_rows(summaries_df, [("shop", iso(at()), iso(at(30)), [("cur:EUR", 1)])])
    assert mixed_file.read_text().splitlines() == retained_lines
    assert recent_file.stat().st_mtime_ns == mtime_before
    [(retired_path, line_count)] = report["left_on_disk"].items()
    assert line_count == len(Path(retired_path).read_text().splitlines()) == 6


def test_plain_json_with_document_keys_is_read_but_not_purged(spark, tmp_path, capsys):
    file = write(
        tmp_path / "files" / "all",
        make_json_line("a", at(1)),
        make_json_line("a", at(1)),
        make_json_line("old", CUTOFF),
    )
    assert run(spark, tmp_path, "--plain-source", "--source-format", "json") == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "target")).select("outletId", "filters"),
        [("shop", [("", 1)])],
    )
    assert len(file.read_text().splitlines()) == 3


@pytest.mark.parametrize(
    "how", [["documents"], ["json", "--plain-source"]], ids=["documents", "json"]
)
def test_files_without_timestamps_are_rejected(spark, tmp_path, how):
    write(tmp_path / "files" / "all", json.dumps({"_id": "a", "time": iso(at(1))}))
    assert run(spark, tmp_path, "--source-format", *how) == EXIT_INVALID_SETTINGS
    assert not (tmp_path / "saved").exists()


def test_purge_interrupted_between_files_completes_on_next_run(spark, tmp_path):
    write(tmp_path / "1", make_json_line("a", CUTOFF))
    (tmp_path / "2.gz").write_bytes(
        gzip.compress(
            f"{make_json_line('b', CUTOFF)}\n{make_json_line('c', at())}".encode()
        )
    )
    with stop_during_swap(after=2):
        DocumentFiles(spark, str(tmp_path)).delete_through(CUTOFF)
    reopened_source = DocumentFiles(spark, str(tmp_path))
    assert_rows(reopened_source.read().select("order_id"), [("c",)])
    leftover_counts = sorted(
        (Path(path).parent.name, line_count)
        for path, line_count in reopened_source.leftovers().items()
    )
    assert leftover_counts == [("_retired", 1), ("_retired", 2), ("_staging", 0)]


def test_full_and_incremental_loads_match_and_duplicate_filenames_lose_no_lines(
    spark, tmp_path
):
    write(
        tmp_path / "exports" / "d1" / "orders.jsonl",
        "bad on day one",
        make_json_line("a", at(), cur="EUR"),
    )
    write(
        tmp_path / "exports" / "d2" / "orders.jsonl",
        "bad on day two",
        make_json_line("a", at(days=1)),
        make_json_line("b", None),
    )

    def load_and_collect(name, *folders):
        store = transaction_store(spark, str(tmp_path / name / "store"))
        quarantine = DayStore(
            spark, str(tmp_path / name / "quarantine"), REJECTED_LINE_SCHEMA
        )
        for folder in folders:
            load_exports(
                ExportFolder(spark, str(tmp_path / "exports" / folder)),
                store,
                quarantine,
            )
        return rows(store.read().select("order_id", "cur")), rows(
            quarantine.read().select("body")
        )

    expected = [("a", "EUR"), ("b", None)], [("bad on day one",), ("bad on day two",)]
    assert (
        load_and_collect("at once", "")
        == load_and_collect("in turn", "d1", "d2")
        == expected
    )
