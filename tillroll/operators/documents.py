"""Parse raw JSON lines into typed transactions and profile their schema."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.documents import (
    json_type,
    extract_fields,
    parse_timestamp,
    parse_json_with_sentinel,
    extract_single_object,
)
from tillroll.schema import DIMENSIONS, DOCUMENT_KEYS
from tillroll.sources.scratch import materialise

OK = "ok"


def with_document(lines: DataFrame) -> DataFrame:
    """Parse `body` into a `document` column, which is null unless the body is exactly one JSON object."""
    parsed = lines.withColumn("sealed", parse_json_with_sentinel("body"))
    return parsed.withColumn("document", extract_single_object("sealed", "body")).drop(
        "sealed"
    )


def decode(lines: DataFrame) -> DataFrame:
    """Decode each line into a `status` and the transaction columns, which are null unless the status is 'ok'.

    The status reports the first validation error: 'bad_json' (not a single object), 'bad_id' (no string id),
    'bad_ts' (not a valid timestamp with a time zone) or 'bad_field' (another field is not a string).
    Keys are case-sensitive; unknown keys are ignored and missing keys become null. The body is kept only
    for rejected lines.
    """
    extracted = with_document(lines).withColumns(
        {
            dtype: extract_fields(F.col("document"), DOCUMENT_KEYS.values(), dtype)
            for dtype in ("variant", "string")
        }
    )
    types = {
        name: json_type(F.col("variant")[key]) for name, key in DOCUMENT_KEYS.items()
    }
    values = {name: F.col("string")[key] for name, key in DOCUMENT_KEYS.items()}
    has_invalid_field = reduce(
        or_,
        (~types[name].isin("string", "null") for name in ("outlet_id", *DIMENSIONS)),
    )
    validated = extracted.withColumns(
        values | {"ts": parse_timestamp(values["ts"])}
    ).withColumn(
        "verdict",
        F.when(F.isnull("document"), "bad_json")
        .when(types["order_id"] != "string", "bad_id")
        .when(F.isnull("ts") & (types["ts"] != "null"), "bad_ts")
        .when(has_invalid_field, "bad_field")
        .otherwise(OK),
    )
    is_ok = F.col("verdict") == OK
    result = F.struct(
        F.col("verdict").alias("status"),
        *(F.when(is_ok, F.col(name)).alias(name) for name in DOCUMENT_KEYS),
        F.when(~is_ok, F.col("body")).alias("body"),
    )
    # The generator blocks predicate pushdown. A pushed-down filter would re-parse the body for every field.
    return validated.select(
        *(name for name in lines.columns if name != "body"), F.inline(F.array(result))
    )


def deduplicate_exported_orders(
    transactions: DataFrame, order_by: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Deduplicate decoded transactions by order id, keeping the first one exported."""
    fields = [name for name in DOCUMENT_KEYS if name != "order_id"]
    first_record = F.min_by(F.struct(*fields), F.struct(*order_by))
    return (
        transactions.groupBy("order_id")
        .agg(first_record.alias("first"))
        .select("order_id", "first.*")
    )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Count each export's documents per top-level key and JSON type, and flag keys with conflicting types."""
    # Each document is also counted once under a null field, which gives the export's total in the same pass.
    entries = F.map_entries(F.col("document").cast("map<string, variant>"))
    counts = materialise(
        with_document(lines)
        .select("export_name", F.inline(F.array_append(entries, F.lit(None))))
        .groupBy(
            "export_name",
            F.col("key").alias("field"),
            json_type("value").alias("json_type"),
        )
        .agg(F.count("*").alias("documents"))
    )
    field_counts = counts.filter("field IS NOT NULL")
    totals = counts.filter("field IS NULL").select(
        "export_name", F.col("documents").alias("export_documents")
    )
    non_null_types = F.collect_set(F.nullif("json_type", F.lit("null")))
    conflicts = field_counts.groupBy("field").agg(
        (F.size(non_null_types) > 1).alias("conflicting")
    )
    return (
        field_counts.join(totals, "export_name")
        .join(conflicts, "field")
        .select(
            "export_name",
            "field",
            "json_type",
            "documents",
            "export_documents",
            "conflicting",
        )
    )
