"""Load and validate raw input. Invalid records are quarantined rather than dropped."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.documents import OK, decode, deduplicate_exported_orders
from tillroll.operators.quality import PROBLEMS_TYPE, split_valid_invalid
from tillroll.operators.shapes import SummaryShape
from tillroll.operators.spellings import standardise
from tillroll.operators.windows import HALF_HOURS, WindowGrid
from tillroll.plans.backfill import backfill
from tillroll.schema import EXPORT_LINE, LONG, STRING, TRANSACTION, build_schema
from tillroll.sources.exports import ExportFolder
from tillroll.sources.scratch import cached, materialise
from tillroll.sources.store import MicroBatch, DayStore

DECODED_LINE_SCHEMA = build_schema(
    build_schema(line_id=LONG, export_name=STRING), TRANSACTION
)
REJECTED_LINE_SCHEMA = build_schema(EXPORT_LINE, status=STRING)
INVALID_TRANSACTION_SCHEMA = build_schema(TRANSACTION, problems=PROBLEMS_TYPE)

_LINE_KEY = ("export_name", "line_id")


@dataclass(frozen=True)
class DocumentTables:
    """The output tables for export lines: typed transactions, and a quarantine for rejected lines."""

    transactions: DayStore
    quarantine: DayStore

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "DocumentTables":
        """Return both tables, located in subdirectories of `path`."""
        return cls(
            DayStore(spark, f"{path}/transactions", DECODED_LINE_SCHEMA, "ts"),
            DayStore(spark, f"{path}/quarantine", REJECTED_LINE_SCHEMA),
        )

    def load(self, lines: DataFrame) -> None:
        """Decode lines and upsert them by export name and line id."""
        with cached(decode(lines)) as decoded_df:
            self.transactions.upsert(_valid_lines(decoded_df), _LINE_KEY)
            self.quarantine.upsert(_rejected_lines(decoded_df), _LINE_KEY)

    def append(self, lines: DataFrame, batch: MicroBatch) -> None:
        """Decode and append one micro-batch of lines, unless the batch was already committed."""
        with cached(decode(lines)) as decoded_df:
            self.transactions.append(_valid_lines(decoded_df), batch)
            self.quarantine.append(_rejected_lines(decoded_df), batch)

    def lines(self) -> DataFrame:
        """Return the union of both tables, with each line's `status`."""
        stored_df = self.transactions.read().withColumn("status", F.lit(OK))
        return stored_df.unionByName(self.quarantine.read(), allowMissingColumns=True)

    def account(self) -> DataFrame:
        """Return the stored and quarantined line counts per export, with the time range of the stored lines."""
        return (
            self.lines()
            .groupBy("export_name")
            .agg(
                F.count("*").alias("line_count"),
                F.count_if(F.col("status") == OK).alias("stored"),
                F.count_if(F.col("status") != OK).alias("quarantined"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )


def load_exports(exports: ExportFolder, store: DayStore, quarantine: DayStore) -> None:
    """Append orders from export files to a transaction store, keeping the first valid line per order.

    Existing orders are not updated, so the result does not depend on how the exports are batched into loads.
    """
    with _read_exported_orders(exports, quarantine) as orders:
        store.append(orders.join(store.read(), "order_id", "left_anti"))


def summarise_exports(
    shape: SummaryShape,
    exports: ExportFolder,
    target: DayStore,
    quarantine: DayStore,
    grid: WindowGrid = HALF_HOURS,
) -> None:
    """Summarise export files, deduplicating orders by keeping the first valid line of each."""
    with _read_exported_orders(exports, quarantine) as orders:
        backfill(shape, orders, target, grid)


def split_by_validity(
    transactions: DataFrame,
    codes: DataFrame,
    now: datetime,
    target: DayStore,
    quarantine: DayStore,
) -> None:
    """Overwrite `target` with the valid transactions, and `quarantine` with the invalid ones and their `problems`."""
    valid_df, invalid_df = split_valid_invalid(transactions, codes, now)
    target.replace_all(valid_df)
    quarantine.replace_all(invalid_df)


def write_standardised_transactions(
    transactions: DataFrame, codes: DataFrame, target: DayStore, change_log: DayStore
) -> DataFrame:
    """Overwrite `target` with the standardised transactions, and `change_log` with one row per changed value.

    Returns the standardised rows with their counts of `changed` and `unresolved` columns.
    """
    standardised_df = standardise(transactions, codes).withColumn(
        "is_changed", F.size("changes") > 0
    )
    standardised_df = materialise(standardised_df, split_by="is_changed")
    change_log.replace_all(
        standardised_df.filter("is_changed").select("order_id", F.inline("changes"))
    )
    target.replace_all(standardised_df)
    return standardised_df.select(
        *TRANSACTION.names, F.size("changes").alias("changed"), "unresolved"
    )


@contextmanager
def _read_exported_orders(
    exports: ExportFolder, quarantine: DayStore
) -> Iterator[DataFrame]:
    with cached(decode(exports.read())) as decoded_df:
        quarantine.upsert(_rejected_lines(decoded_df), _LINE_KEY)
        yield deduplicate_exported_orders(_valid_lines(decoded_df), exports.line_order)


def _valid_lines(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.col("status") == OK)


def _rejected_lines(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.col("status") != OK)
