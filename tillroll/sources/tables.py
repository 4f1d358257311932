"""File-based input tables, read with fixed schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillroll import schema
from tillroll.functions.instants import is_between

TABLES = {
    "transactions": schema.TRANSACTION,
    "order_events": schema.ORDER_EVENT,
    "transaction_docs": schema.EXPORT_LINE,
    "summary_archive": schema.ARCHIVED_SUMMARY,
    "summary_requests": schema.SUMMARY_REQUEST,
    "job_details": schema.JOB_RECORD,
    "job_saves": schema.JOB_SAVE,
    "dimension_codes": schema.DIMENSION_CODE,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`. Missing columns are read as null."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class ReadOnlyTransactionSource:
    """A source of externally managed transaction files, which are never purged."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the rows within the optional, inclusive time bounds.

        Document field names are accepted as column aliases. Missing columns are read as null.
        """
        document_keys = schema.DOCUMENT_KEYS
        column_types = {
            name: field.dataType
            for field in schema.TRANSACTION
            for name in (field.name, document_keys[field.name])
        }
        raw_df = self.spark.read.load(
            self.path,
            self.file_format,
            schema.build_schema(**column_types),
            mode="FAILFAST",
        )
        df = raw_df.select(
            *(
                F.coalesce(name, document_keys[name]).alias(name)
                for name in schema.TRANSACTION.names
            )
        )
        return df.filter(is_between(F.col("ts"), since, until))

    def purged_through(self) -> None:
        """Return None, since deletes by the external system are not tracked."""


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast columns to match `target_schema`, filling missing columns with null."""
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in target_schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns).to(target_schema)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], target_schema: StructType
) -> DataFrame:
    """Build a small DataFrame from query plan literals. Unlike `createDataFrame`, this starts no Python worker."""
    structs = (
        F.struct(
            *(F.lit(row[field.name]).cast(field.dataType) for field in target_schema)
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(ArrayType(target_schema)))
    )
