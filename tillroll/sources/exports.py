"""Folders of JSON Lines exports, read as (`line_id`, `export_name`, `body`) in batch or streaming mode."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions.joins import salted_lookup_join
from tillroll.schema import EXPORT_LINE
from tillroll.sources.folders import Folder
from tillroll.sources.scratch import materialise

EXPORT_FOLDER = "export"


@dataclass(frozen=True)
class ExportFolder:
    """Export files read recursively from `path`.

    A plain file is one export, named by its file path, with one document per line. In a `numbered` file each line is
    an envelope, `{"line_id": ..., "export_name": ..., "body": ...}`, so that one export can span
    multiple files while preserving line order.
    """

    spark: SparkSession
    path: str
    numbered: bool = False

    @property
    def line_order(self) -> tuple[str, ...]:
        """The sort columns that restore the original line order across all exports."""
        return ("line_id",) if self.numbered else ("export_name", "line_id")

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read all lines from the folder, or only from `files` if given."""
        escaped_paths = (
            None
            if files is None
            else [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", file) for file in files]
        )
        return self.lines(self._open(self.spark.read, escaped_paths or self.path))

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream files as they arrive, up to roughly `batch_bytes` per trigger. Pass each micro-batch to `lines`."""
        reader = self.spark.readStream
        return self._open(
            reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader,
            self.path,
        )

    def lines(self, batch_df: DataFrame) -> DataFrame:
        """Return a batch as export lines. Lines of plain files are numbered from 1 within each file."""
        return batch_df if self.numbered else _add_line_numbers(batch_df)

    def _open(
        self, reader: DataFrameReader | DataStreamReader, path: str | list[str]
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", "true")
        if self.numbered:
            return reader.json(path, schema=EXPORT_LINE, mode="FAILFAST")
        return reader.text(path).selectExpr(
            "value AS body", "_metadata.file_path", "_metadata.file_block_start"
        )


def export_folder_name() -> Column:
    """Build a filesystem-safe folder name from `export_name`. The envelope retains the original name."""
    sanitised_name = F.substring(
        F.regexp_replace("export_name", r"[^\w.-]", "_"), 1, 64
    )
    return F.concat_ws("-", sanitised_name, F.hex(F.crc32("export_name"))).alias(
        EXPORT_FOLDER
    )


def write_exports(lines: DataFrame, path: str) -> ExportFolder:
    """Write lines to the new folder `path` in the numbered format, partitioned by export."""
    rebalanced = lines.select(*EXPORT_LINE.names, export_folder_name()).hint(
        "rebalance", EXPORT_FOLDER
    )
    rebalanced.write.partitionBy(EXPORT_FOLDER).json(path)
    return ExportFolder(lines.sparkSession, path, numbered=True)


def write_documents(lines: DataFrame, path: str) -> ExportFolder:
    """Write raw document bodies to the new folder `path`, so path order follows `export_name`, then `line_id`.

    Each export gets a numbered subfolder with one file, or several consecutive files if it is large. A null body
    is written as an empty line.
    """
    export_number = F.format_string(
        "%09d", F.row_number().over(Window.orderBy("export_name"))
    ).alias(EXPORT_FOLDER)
    numbered = salted_lookup_join(
        lines,
        lines.select("export_name").distinct().select("*", export_number),
        "export_name",
        "line_id",
    )
    sorted_lines = numbered.repartitionByRange(
        EXPORT_FOLDER, "line_id"
    ).sortWithinPartitions(EXPORT_FOLDER, "line_id")
    sorted_lines.select("body", EXPORT_FOLDER).write.partitionBy(EXPORT_FOLDER).text(
        path
    )
    parent, _, name = path.rstrip("/").rpartition("/")
    Folder(lines.sparkSession, parent or ".").note_written(name)
    return ExportFolder(lines.sparkSession, path)


def _add_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Number each file's lines without sorting them, using cumulative line counts per block as offsets."""
    block_keys = ["file_path", "file_block_start"]
    # Materialise once, because a second scan might split the files into different blocks.
    indexed_lines = materialise(
        raw_lines.withColumn("row", F.monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets = (
        indexed_lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
        .select(
            *block_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last_row")).alias("offset")
        )
    )
    return indexed_lines.join(offsets, block_keys).select(
        (F.col("row") + F.col("offset")).alias("line_id"),
        F.col("file_path").alias("export_name"),
        "body",
    )
