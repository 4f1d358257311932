"""Deduplicate a summary archive and split it into one store per shape."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.archive import (
    SUMMARY_NAMES,
    newest_combination_documents,
    newest_facet_documents,
    shape_name,
)
from tillroll.schema import (
    ARCHIVED_SUMMARY,
    COMBINATION_SUMMARY,
    FACET_SUMMARY,
    LONG,
    STRING,
    build_schema,
)
from tillroll.sources.store import DayStore

_PROVENANCE_SCHEMA = build_schema(summary_id=LONG, copies=LONG)


@dataclass(frozen=True)
class CleanArchive:
    """One store per summary shape, plus one for documents that were superseded or match neither shape."""

    facets: DayStore
    combinations: DayStore
    set_aside: DayStore

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "CleanArchive":
        """Return an archive whose three stores are in subdirectories of `path`."""
        return cls(
            DayStore(
                spark,
                f"{path}/facet",
                build_schema(FACET_SUMMARY, _PROVENANCE_SCHEMA),
                "startTime",
            ),
            DayStore(
                spark,
                f"{path}/combination",
                build_schema(COMBINATION_SUMMARY, _PROVENANCE_SCHEMA),
                "startTime",
            ),
            DayStore(
                spark,
                f"{path}/set_aside",
                build_schema(ARCHIVED_SUMMARY, reason=STRING),
            ),
        )

    def rebuild(self, archive: DataFrame) -> None:
        """Overwrite the stores, writing each document of `archive` in full to exactly one of them."""
        self.facets.replace_all(
            newest_facet_documents(archive).withColumnsRenamed(SUMMARY_NAMES)
        )
        self.combinations.replace_all(
            newest_combination_documents(archive).withColumnsRenamed(SUMMARY_NAMES)
        )
        reason = F.when(F.isnull(shape_name()), "shapeless").otherwise("superseded")
        self.set_aside.replace_all(
            archive.join(self.index(), "summary_id", "left_anti").withColumn(
                "reason", reason
            )
        )

    def index(self) -> DataFrame:
        """Return one row per retained document, with its key columns and its number of copies in the archive."""

        def read_index_entries(
            store: DayStore, shape: str, currency_expr: str
        ) -> DataFrame:
            return store.read().selectExpr(
                "summary_id",
                f"'{shape}' AS shape",
                "outletId AS outlet_id",
                "startTime AS start_time",
                f"CAST({currency_expr} AS STRING) AS currency",
                "copies",
            )

        facet_entries = read_index_entries(
            self.facets, "facet", "paymentTransactions[0].currency"
        )
        return facet_entries.unionByName(
            read_index_entries(self.combinations, "combination", "NULL")
        )
