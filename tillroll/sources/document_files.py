"""A catch-up job source that reads stored documents directly, without a separate ingestion step."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.instants import timestamp_literal, is_between
from tillroll.functions.joins import salted_lookup_join
from tillroll.operators.documents import (
    OK,
    decode,
    deduplicate_exported_orders,
    with_document,
)
from tillroll.schema import DOCUMENT_KEYS
from tillroll.sources import staging
from tillroll.sources.exports import ExportFolder
from tillroll.sources.folders import Folder
from tillroll.sources.scratch import materialise

log = logging.getLogger(__name__)

FORMAT = "documents"


def is_document_format(spark: SparkSession, path: str) -> bool:
    """Return whether the first JSON line with a timestamp key uses the document key `_ts` rather than `ts`."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    keys = lines.select(F.regexp_extract("value", r'"(_?ts)"\s*:', 1).alias("key"))
    return keys.filter("key != ''").first() == (DOCUMENT_KEYS["ts"],)


class DocumentFiles:
    """JSON Lines files with document keys (`_id`, `_ts`, `or`, etc.), decoded lazily and cached.

    Orders are deduplicated by keeping the first valid line in file path order. Invalid lines are counted and
    left in place. Files must not be appended to once they are in the folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self._exports = ExportFolder(spark, path)
        self._decoded: DataFrame | None = None
        self._unusable = 0

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return deduplicated orders within the optional inclusive bounds. Missing keys are read as null."""
        orders = deduplicate_exported_orders(
            self._lines().filter(F.col("status") == OK), self._exports.line_order
        )
        return orders.filter(is_between(F.col("ts"), since, until))

    def unusable_lines(self) -> int:
        """Return the number of invalid lines. Raise ValueError if lines exist but none has a timestamp key."""
        self._lines()
        return self._unusable

    def delete_through(self, cutoff: datetime) -> int:
        """Delete valid lines with a timestamp at or before `cutoff` and return the number deleted.

        Only affected files are rewritten, preserving their names and the order of the remaining lines.
        """
        expired = (
            self._lines()
            .filter(F.col("ts") <= timestamp_literal(cutoff))
            .select(*self._exports.line_order)
        )
        expired_counts = materialise(
            expired.groupBy("export_name")
            .count()
            .withColumn("file", F.md5("export_name"))
        )
        affected_files = expired_counts.collect()
        if not affected_files:
            return 0
        file_names = {
            f"file={row.file}": self._root.name_of(row.export_name)
            for row in affected_files
        }
        lines = self._exports.read([self._root / name for name in file_names.values()])
        retained_lines = salted_lookup_join(
            lines, expired_counts, "export_name", "line_id"
        ).join(expired, expired.columns, "left_anti")
        sorted_lines = (
            retained_lines.repartition("file")
            .sortWithinPartitions("file", "line_id")
            .select("body", "file")
        )
        writer = (
            sorted_lines.write.partitionBy("file")
            .option("maxRecordsPerFile", 0)
            .format("text")
        )
        with staging.staged(self._root, writer) as (staging_dir, entries):
            renames = {
                f"{entry}/{self._root.names(f'{staging_dir}/{entry}')[0]}": _strip_compression_suffix(
                    file_names[entry]
                )
                for entry in entries
            }
            staging.record_purge(self._root, cutoff)
            self._decoded = None
            staging.swap_staged_entries(
                self._root, staging_dir, list(file_names.values()), renames
            )
        return sum(row["count"] for row in affected_files)

    def purged_through(self) -> datetime | None:
        """Return the latest cutoff at which a purge deleted lines."""
        return staging.get_last_purge_cutoff(self._root)

    def leftovers(self) -> dict[str, int]:
        """Return the line count of each externally written file that was replaced."""
        return staging.leftovers(self._root, self.spark.read.format("text"))

    def _lines(self) -> DataFrame:
        if self._decoded is None:
            staging.complete_pending_swap(self._root)
            lines = self._exports.read()
            decoded = materialise(decode(lines).drop("body"))
            total_count, timestamp_count, invalid_count = decoded.agg(
                F.count("*"), F.count("ts"), F.count_if(F.col("status") != OK)
            ).first()
            has_timestamp_key = F.map_contains_key(
                F.col("document").cast("map<string, variant>"), DOCUMENT_KEYS["ts"]
            )
            if (
                total_count
                and not timestamp_count
                and with_document(lines).filter(has_timestamp_key).isEmpty()
            ):
                raise ValueError(
                    f"no line in {self._root.path} has the key {DOCUMENT_KEYS['ts']}"
                )
            log.info("%d of %d lines are unusable", invalid_count, total_count)
            self._decoded, self._unusable = decoded, invalid_count
        return self._decoded


def _strip_compression_suffix(name: str) -> str:
    """Append `.txt` to a name that ends in a compression suffix, since rewritten files are uncompressed."""
    return (
        f"{name}.txt"
        if name.endswith((".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst"))
        else name
    )
