"""Command-line interface. Exits with 2 on invalid settings, before anything is written, and with 1 on failure."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from itertools import permutations

from pyspark.sql import SparkSession

from tillroll.functions.instants import EPOCH, HALF_HOUR, HOUR, as_utc
from tillroll.operators.retention import RETENTION_DAYS
from tillroll.operators.shapes import FACET, SHAPES, SPLIT_FACET, SummaryShape
from tillroll.operators.windows import WindowGrid
from tillroll.plans.backfill import backfill_source
from tillroll.plans.catchup import CatchupJob, run_jobs
from tillroll.plans.ingest import REJECTED_LINE_SCHEMA, load_exports
from tillroll.plans.stores import checkpoint_store, summary_store, transaction_store
from tillroll.queries.catalog import all_queries
from tillroll.schema import ORDER_EVENT
from tillroll.session import build_session
from tillroll.sources import document_files, mongodb
from tillroll.sources.document_files import DocumentFiles
from tillroll.sources.exports import ExportFolder
from tillroll.sources.folders import Folder
from tillroll.sources.interfaces import Source, Store
from tillroll.sources.store import FILE_FORMATS, DayStore
from tillroll.sources.tables import ReadOnlyTransactionSource
from tillroll.streaming.rollups import open_rejected_store, start_rollup
from tillroll.streaming.runner import FILES_PER_DAY, await_all, read_landing_stream

log = logging.getLogger(__name__)

EXIT_FAILURE = 1
EXIT_INVALID_SETTINGS = 2

_STORE_FORMATS = [*FILE_FORMATS, mongodb.FORMAT]

# Each command validates its arguments and opens its stores, then returns a callable that runs the job.
Job = Callable[[], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. A caller-provided session is reused and left running."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        job = args.prepare(spark or build_session(args.master), args)
    except ValueError as error:
        log.error("bad settings: %s", error)
        return EXIT_INVALID_SETTINGS
    try:
        job()
    except Exception:
        log.exception("%s failed", args.command)
        return EXIT_FAILURE
    return 0


def _prepare_run(spark: SparkSession, args: argparse.Namespace) -> Job:
    locations_by_shape = {
        shape: getattr(args, shape) for shape in SHAPES if getattr(args, shape)
    }
    if not locations_by_shape:
        raise ValueError("choose a job with --facet, --combination or both")
    _require_disjoint_paths(
        [
            args.source,
            *(location for pair in locations_by_shape.values() for location in pair),
        ]
    )
    retention_days = None if args.no_purge or args.plain_source else args.retention_days
    if args.source_format == mongodb.FORMAT and retention_days is not None:
        mongodb.get_client_class()
    source = _open_source(spark, args)
    source_metrics = (
        {"unusable_lines": source.unusable_lines()}
        if isinstance(source, DocumentFiles)
        else {}
    )
    jobs = [
        CatchupJob(
            _resolve_shape(shape, args),
            _open_target_store(spark, target, SHAPES[shape], args.target_format),
            _open_checkpoint_store(spark, checkpoints, args.checkpoint_format),
            args.window,
            include_end=not args.exclude_end,
        )
        for shape, (target, checkpoints) in locations_by_shape.items()
    ]

    def run() -> None:
        for report in run_jobs(
            source, jobs, args.now or datetime.now(UTC), retention_days
        ):
            print(
                json.dumps(asdict(report) | source_metrics, default=datetime.isoformat)
            )

    return run


def _prepare_backfill(spark: SparkSession, args: argparse.Namespace) -> Job:
    _require_disjoint_paths([args.source, args.target])
    shape = _resolve_shape(args.shape, args)
    grid = WindowGrid(args.window, args.origin)
    source = _open_source(spark, args)
    target = _validate_store(
        summary_store(spark, args.target, shape, args.target_format)
    )
    return lambda: backfill_source(shape, source, target, grid, args.since, args.until)


def _prepare_load(spark: SparkSession, args: argparse.Namespace) -> Job:
    _require_disjoint_paths([args.input, args.store])
    open_store = transaction_store if args.kind == "transactions" else checkpoint_store
    store = _validate_store(open_store(spark, args.store, args.store_format))
    reader = (
        spark.read.schema(store.schema)
        .format(args.input_format)
        .option("mode", "FAILFAST")
    )
    return lambda: store.upsert(reader.load(args.input), keys=store.schema.names[:1])


def _prepare_ingest(spark: SparkSession, args: argparse.Namespace) -> Job:
    _require_disjoint_paths([args.exports, args.store, args.quarantine])
    store = _validate_store(transaction_store(spark, args.store, args.store_format))
    quarantine = _validate_store(DayStore(spark, args.quarantine, REJECTED_LINE_SCHEMA))
    return lambda: load_exports(ExportFolder(spark, args.exports), store, quarantine)


def _prepare_stream(spark: SparkSession, args: argparse.Namespace) -> Job:
    _require_disjoint_paths([args.events, args.target, args.refused, args.progress])
    shape = _resolve_shape(args.shape, args)
    target = _validate_store(
        summary_store(spark, args.target, shape, args.target_format)
    )
    rejected_store = _validate_store(open_rejected_store(spark, args.refused))

    def run() -> None:
        events_df = read_landing_stream(
            spark, args.events, ORDER_EVENT, batch_bytes=args.batch_mb << 20
        )
        timing = (args.window, args.wait, args.every)
        await_all(
            start_rollup(
                shape,
                events_df,
                target,
                rejected_store,
                args.progress,
                *timing,
                args.files_per_day,
            )
        )

    return run


def _prepare_query(spark: SparkSession, args: argparse.Namespace) -> Job:
    def run() -> None:
        result_df = all_queries()[args.name](spark, args.data)
        if args.output:
            result_df.write.options(**FILE_FORMATS[args.format]).save(
                args.output, args.format
            )
        else:
            result_df.show(truncate=60)

    return run


def _prepare_purge(spark: SparkSession, args: argparse.Namespace) -> Job:
    store = DayStore.open(spark, args.store)
    if store.time_column is None:
        raise ValueError(f"the rows of {args.store} have no time to purge them by")

    def run() -> None:
        print(
            json.dumps(
                {
                    "purged": store.delete_through(args.through),
                    "left_on_disk": store.leftovers(),
                }
            )
        )

    return run


def _prepare_unused(spark: SparkSession, args: argparse.Namespace) -> Job:
    store = DayStore.open(spark, args.store)
    return lambda: print(*store.leftovers(), sep="\n")


def _resolve_shape(name: str, args: argparse.Namespace) -> SummaryShape:
    return SPLIT_FACET if args.split_entries and name == FACET.name else SHAPES[name]


def _open_file_source(spark: SparkSession, path: str, file_format: str) -> Source:
    """Open plain files rather than a store. JSON Lines timestamped by `_ts` are read as stored documents."""
    if file_format == mongodb.FORMAT or not Folder(spark, path).exists():
        raise ValueError(f"there are no {file_format} files at {path}")
    if file_format == document_files.FORMAT or (
        file_format == "json" and document_files.is_document_format(spark, path)
    ):
        return DocumentFiles(spark, path)
    source = ReadOnlyTransactionSource(spark, path, file_format)
    if source.read().dropna(subset="ts").isEmpty() and not source.read().isEmpty():
        raise ValueError(f"no row at {path} has a time in ts or _ts")
    return source


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    location = args.source
    store_format = args.source_format
    if args.plain_source or store_format == document_files.FORMAT:
        return _open_file_source(spark, location, store_format)
    if store_format == mongodb.FORMAT:
        return mongodb.Collection.of_transactions(spark, location)
    store = transaction_store(spark, location, store_format)
    if not store.exists():
        raise ValueError(
            f"{location} is no transaction store; fill one with the load command"
        )
    return store


def _open_target_store(
    spark: SparkSession, location: str, shape: SummaryShape, store_format: str
) -> Store:
    if store_format == mongodb.FORMAT:
        return mongodb.Collection(spark, location, shape.schema)
    return _validate_store(summary_store(spark, location, shape, store_format))


def _open_checkpoint_store(
    spark: SparkSession, location: str, store_format: str
) -> Store:
    if store_format == mongodb.FORMAT:
        return mongodb.Collection.of_checkpoints(spark, location)
    return _validate_store(checkpoint_store(spark, location, store_format))


def _validate_store(store: DayStore) -> DayStore:
    """Fail fast, rather than mid-run, if the path holds an incompatible store."""
    store.exists()
    return store


def _require_disjoint_paths(paths: Sequence[str]) -> None:
    for parent, child in permutations((f"{path.rstrip('/')}/" for path in paths), 2):
        if child.startswith(parent):
            raise ValueError(
                f"every store needs a place of its own, but {child} lies in {parent}"
            )


def _parse_timestamp(text: str) -> datetime:
    try:
        return as_utc(datetime.fromisoformat(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected a time like 2024-03-01T10:30:00Z: {error}"
        ) from error


def _parse_positive_int(text: str) -> int:
    if not text.isdigit() or int(text) == 0:
        raise argparse.ArgumentTypeError("expected a positive whole number")
    return int(text)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=_parse_positive_int(text))


def _parse_days(text: str) -> int:
    if not text.isdigit():
        raise argparse.ArgumentTypeError("expected a whole number of days")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Windowed summaries of card payments per outlet."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, prepare: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(prepare=prepare)
        return subparser

    source, window, target, store = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument(
        "--source",
        required=True,
        help="the transaction store: a path, or database.collection",
    )
    source.add_argument(
        "--source-format",
        choices=[*_STORE_FORMATS, document_files.FORMAT],
        default="parquet",
    )
    source.add_argument(
        "--plain-source",
        action="store_true",
        help="the source is plain files, never to be purged",
    )
    window.add_argument(
        "--window-minutes",
        dest="window",
        type=_parse_minutes,
        default=HALF_HOUR,
        metavar="N",
    )
    window.add_argument(
        "--split-entries",
        action="store_true",
        help="split a channel with a null key by facet",
    )
    target.add_argument("shape", choices=list(SHAPES))
    target.add_argument("--target", required=True, help="the summary store")
    target.add_argument(
        "--target-format", choices=list(FILE_FORMATS), default="parquet"
    )
    store.add_argument("--store", required=True, help="the store to fill")
    store.add_argument("--store-format", choices=list(FILE_FORMATS), default="parquet")

    run = add_command(
        "run",
        _prepare_run,
        "summarise all windows since the checkpoint, then purge",
        source,
        window,
    )
    for shape in SHAPES:
        run.add_argument(
            f"--{shape}",
            nargs=2,
            metavar=("TARGET", "CHECKPOINTS"),
            help=f"run the {shape} job",
        )
    run.add_argument("--target-format", choices=_STORE_FORMATS, default="parquet")
    run.add_argument("--checkpoint-format", choices=_STORE_FORMATS, default="parquet")
    run.add_argument(
        "--now",
        type=_parse_timestamp,
        help="handle the windows that end before this; by default the clock",
    )
    run.add_argument(
        "--retention-days", type=_parse_days, default=RETENTION_DAYS, metavar="N"
    )
    run.add_argument(
        "--no-purge", action="store_true", help="leave the source as it is"
    )
    run.add_argument(
        "--exclude-end",
        action="store_true",
        help="count a row on a bound in the later window only",
    )

    backfill = add_command(
        "backfill",
        _prepare_backfill,
        "summarise the whole source",
        source,
        window,
        target,
    )
    backfill.add_argument(
        "--origin",
        type=_parse_timestamp,
        default=EPOCH,
        help="an instant at which a window starts",
    )
    backfill.add_argument(
        "--since",
        type=_parse_timestamp,
        help="skip the windows that begin earlier; purged ones always are",
    )
    backfill.add_argument(
        "--until", type=_parse_timestamp, help="skip the windows that end later"
    )

    stream = add_command(
        "stream", _prepare_stream, "summarise order events as they land", window, target
    )
    stream.add_argument(
        "--events",
        required=True,
        help="the folder in which Parquet files of events land",
    )
    stream.add_argument(
        "--refused", required=True, help="the store for events that cannot be counted"
    )
    stream.add_argument(
        "--progress", required=True, help="the folder for the stream's state"
    )
    stream.add_argument(
        "--wait-minutes",
        dest="wait",
        type=_parse_minutes,
        default=HOUR,
        metavar="N",
        help="for late events",
    )
    stream.add_argument(
        "--every-minutes",
        dest="every",
        type=_parse_minutes,
        metavar="N",
        help="keep running",
    )
    stream.add_argument(
        "--batch-mb",
        type=_parse_positive_int,
        default=65_536,
        metavar="N",
        help="the most input per batch",
    )
    stream.add_argument(
        "--files-per-day",
        type=_parse_positive_int,
        default=FILES_PER_DAY,
        metavar="N",
        help="for each batch",
    )

    load = add_command(
        "load", _prepare_load, "upsert plain files into a store, by id", store
    )
    load.add_argument("kind", choices=["transactions", "checkpoints"])
    load.add_argument("--input", required=True)
    load.add_argument("--input-format", choices=list(FILE_FORMATS), default="parquet")

    ingest = add_command(
        "ingest",
        _prepare_ingest,
        "decode raw JSON exports into a transaction store",
        store,
    )
    ingest.add_argument(
        "--exports", required=True, help="the folder of JSON-lines files"
    )
    ingest.add_argument(
        "--quarantine", required=True, help="the store for unusable lines"
    )

    query = add_command(
        "query", _prepare_query, "run a ready-made query over a data folder"
    )
    query.add_argument(
        "name", choices=list(all_queries()), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--data", required=True, help="the folder with the input tables")
    query.add_argument(
        "--output",
        help="a new folder for the result; without one its first rows are shown",
    )
    query.add_argument("--format", choices=list(FILE_FORMATS), default="parquet")

    purge = add_command("purge", _prepare_purge, "delete the old rows of any store")
    purge.add_argument("store")
    purge.add_argument(
        "--through",
        type=_parse_timestamp,
        required=True,
        help="the last instant to delete",
    )

    add_command(
        "unused", _prepare_unused, "list the folders that a store no longer needs"
    ).add_argument("store")
    return parser
