"""Strict JSON parsing using Spark's variant type.

`from_json` would coerce numbers to strings and accept single quotes. A variant preserves each value's
original type, so callers can validate it.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, time with seconds, an optional fraction, then Z or an offset.
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"

# JSON types keyed by the first three letters of the variant type name; all other types are numbers.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}


def parse_json_with_sentinel(text: Column | str) -> Column:
    """Parse `text` wrapped in an array with its hash as a trailing sentinel; return null if that is invalid JSON.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is the second
    element only if there is no trailing content, which `extract_single_object` checks.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def extract_single_object(parsed: Column | str, text: Column | str) -> Column:
    """Extract the variant from `parse_json_with_sentinel(text)`, or null unless `text` is exactly one JSON object."""
    is_single_value = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(
        is_single_value & F.rlike(text, F.lit(r"^\s*\{")),
        F.variant_get(parsed, "$[0]", "variant"),
    )


def extract_fields(document: Column, keys: Iterable[str], data_type: str) -> Column:
    """Extract top-level keys into a struct of `data_type` fields. Keys are case-sensitive; missing keys yield null."""
    return document.cast(
        f"struct<{', '.join(f'`{key}`: {data_type}' for key in keys)}>"
    )


def json_type(value: Column | str) -> Column:
    """Return 'string', 'number', 'boolean', 'object', 'array' or 'null'. A missing value is also 'null'."""
    prefix = F.substring(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), 1, 3)
    type_by_prefix = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.coalesce(F.try_element_at(type_by_prefix, prefix), F.lit("number"))


def parse_timestamp(text: Column) -> Column:
    """Parse a full ISO-8601 timestamp with a time zone, truncating to microseconds; return null for other input."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
