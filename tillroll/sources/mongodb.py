"""MongoDB collections as the source, target or checkpoint store of a catch-up job.

Reads and writes use the MongoDB Spark connector (version 10), whose JAR must be on the classpath.
The connector does not support deletes, so purges run on the server through `pymongo`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.instants import is_between
from tillroll.schema import CHECKPOINT, DOCUMENT_KEYS, TRANSACTION, build_schema
from tillroll.sources.scratch import cached
from tillroll.sources.tables import conform_to_schema

FORMAT = "mongodb"

# Use the connector's own config key for the connection URI to keep passwords off the command line.
URI_SETTING = "spark.mongodb.connection.uri"

# Maps checkpoint column names to document field names.
_CHECKPOINT_KEYS = {"job_id": "_id", "end_time": "endTime", "purge_due": "purgeDue"}


def get_client_class() -> type:
    """Import and return `MongoClient`, an optional dependency required for purges."""
    try:
        from pymongo import MongoClient
    except ImportError as error:
        raise ValueError(
            "purging a collection needs pymongo; install tillroll[mongodb]"
        ) from error
    return MongoClient


@dataclass(frozen=True)
class Collection:
    """A MongoDB collection exposed as a table with `schema`. `namespace` has the form `database.collection`.

    `stored_keys` maps column names to document field names where they differ.
    """

    spark: SparkSession
    namespace: str
    schema: StructType
    stored_keys: Mapping[str, str] = field(default_factory=dict)
    time_column: str | None = None

    def __post_init__(self):
        if not all(self._options().values()):
            raise ValueError(
                f"{self.namespace!r} must be database.collection, and {URI_SETTING} must be set"
            )

    @classmethod
    def of_transactions(cls, spark: SparkSession, namespace: str) -> "Collection":
        """Return a source collection of transactions."""
        return cls(spark, namespace, TRANSACTION, DOCUMENT_KEYS, "ts")

    @classmethod
    def of_checkpoints(cls, spark: SparkSession, namespace: str) -> "Collection":
        """Return the checkpoint collection for a single job."""
        return cls(spark, namespace, CHECKPOINT, _CHECKPOINT_KEYS)

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read documents, with missing fields as null. The inclusive bounds are pushed down to the server."""
        document_schema = build_schema(
            **{self._key(column.name): column.dataType for column in self.schema}
        )
        df = (
            self.spark.read.format(FORMAT)
            .options(**self._options())
            .schema(document_schema)
            .load()
            .toDF(*self.schema.names)
        )
        return (
            df.filter(is_between(F.col(self.time_column), since, until))
            if self.time_column
            else df
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert one document per row, matching on `keys`."""
        documents_df = conform_to_schema(df, self.schema).withColumnsRenamed(
            dict(self.stored_keys)
        )
        self._replace(documents_df, [self._key(key) for key in keys])

    def replace_range(self, df: DataFrame, start: datetime, end: datetime) -> int:
        """Upsert the summaries for a range of windows, and return the row count.

        Document IDs are derived from the window, outlet and currency. Task and job retries are
        therefore idempotent, and the range does not need to be deleted first.
        """
        id_columns = [F.col("startTime"), F.col("endTime"), F.col("outletId")]
        if "paymentTransactions" in self.schema.names:
            id_columns.append(
                F.slice("paymentTransactions.currency", 1, 1).alias("currency")
            )
        document_id = F.sha2(F.to_json(F.struct(*id_columns)), 256)
        with cached(
            conform_to_schema(df, self.schema).withColumn("_id", document_id)
        ) as documents_df:
            self._replace(documents_df, ["_id"])
            return documents_df.count()

    def delete_through(self, cutoff: datetime) -> int:
        """Delete documents at or before `cutoff` on the server, and return the number deleted."""
        options = self._options()
        with get_client_class()(options["connection.uri"]) as client:
            collection = client[options["database"]][options["collection"]]
            return collection.delete_many(
                {self._key(self.time_column): {"$lte": cutoff}}
            ).deleted_count

    def purged_through(self) -> None:
        """Return None, since collections do not track purge history."""

    def leftovers(self) -> dict[str, int]:
        """Return an empty dict, since MongoDB leaves no orphaned files."""
        return {}

    def _key(self, column: str) -> str:
        return self.stored_keys.get(column, column)

    def _options(self) -> dict[str, str]:
        database, _, collection = self.namespace.partition(".")
        return {
            "connection.uri": self.spark.conf.get(URI_SETTING, ""),
            "database": database,
            "collection": collection,
        }

    def _replace(self, documents_df: DataFrame, keys: Sequence[str]) -> None:
        upsert_options = {
            "operationType": "replace",
            "upsertDocument": "true",
            "idFieldList": ",".join(keys),
        }
        documents_df.write.format(FORMAT).options(
            **self._options(), **upsert_options
        ).mode("append").save()
