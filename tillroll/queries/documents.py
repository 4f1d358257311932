"""Queries for raw JSON export ingestion and transaction data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.documents import profile_schema
from tillroll.operators.quality import completeness_report
from tillroll.operators.shapes import COMBINATION, FACET, SummaryShape
from tillroll.operators.spellings import CHANGE_LOG_SCHEMA
from tillroll.plans.ingest import (
    INVALID_TRANSACTION_SCHEMA,
    REJECTED_LINE_SCHEMA,
    DocumentTables,
    load_exports,
    write_standardised_transactions,
    split_by_validity,
    summarise_exports,
)
from tillroll.plans.stores import transaction_store
from tillroll.queries.common import (
    AS_OF,
    create_target_store,
    scratch_path,
    with_json_entries,
)
from tillroll.schema import TRANSACTION
from tillroll.sources.exports import ExportFolder, write_documents, write_exports
from tillroll.sources.store import DayStore
from tillroll.sources.tables import read_table


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines into a typed table, quarantine invalid ones and return every line with its status."""
    tables = DocumentTables.at(spark, scratch_path(spark, "documents"))
    tables.load(read_table(spark, data_dir, "transaction_docs"))
    return tables.lines().select("line_id", "status", *TRANSACTION.names)


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sparse documents from plain JSON Lines files into a transaction store, deduplicated by order ID."""
    store = transaction_store(spark, scratch_path(spark, "transactions"))
    files = write_documents(
        read_table(spark, data_dir, "transaction_docs"), scratch_path(spark, "exports")
    )
    load_exports(files, store, _create_quarantine_store(spark))
    return store.read()


def document_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in each export and flag type conflicts."""
    return profile_schema(read_table(spark, data_dir, "transaction_docs"))


def facet_rollup_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate JSON Lines exports into facet summaries stored as JSON documents."""
    return with_json_entries(_run_export_rollup(FACET, spark, data_dir))


def combination_rollup_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate JSON Lines exports into combination summaries stored as JSON documents."""
    return _run_export_rollup(COMBINATION, spark, data_dir)


def validate_transactions(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Split transactions into valid and quarantine tables and return one row per validation error."""
    valid_store = transaction_store(spark, scratch_path(spark, "clean"))
    quarantine_store = DayStore(
        spark, scratch_path(spark, "quarantine"), INVALID_TRANSACTION_SCHEMA
    )
    codes = read_table(spark, data_dir, "dimension_codes")
    split_by_validity(
        read_table(spark, data_dir, "transactions"),
        codes,
        now,
        valid_store,
        quarantine_store,
    )
    return quarantine_store.read().select("order_id", F.inline("problems"))


def standardise_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise case and whitespace in codes and outlet IDs, writing to a new store and logging every change."""
    target = transaction_store(spark, scratch_path(spark, "transactions"))
    change_log = DayStore(spark, scratch_path(spark, "changes"), CHANGE_LOG_SCHEMA)
    codes = read_table(spark, data_dir, "dimension_codes")
    return write_standardised_transactions(
        read_table(spark, data_dir, "transactions"), codes, target, change_log
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field completeness per outlet and day, including the count of rows excluded from facet summaries."""
    return completeness_report(read_table(spark, data_dir, "transactions"))


def _run_export_rollup(
    shape: SummaryShape, spark: SparkSession, data_dir: str
) -> DataFrame:
    target = create_target_store(spark, shape, "json")
    summarise_exports(
        shape,
        _write_export_files(spark, data_dir),
        target,
        _create_quarantine_store(spark),
    )
    return target.read()


def _write_export_files(spark: SparkSession, data_dir: str) -> ExportFolder:
    return write_exports(
        read_table(spark, data_dir, "transaction_docs"), scratch_path(spark, "exports")
    )


def _create_quarantine_store(spark: SparkSession) -> DayStore:
    return DayStore(spark, scratch_path(spark, "quarantine"), REJECTED_LINE_SCHEMA)
