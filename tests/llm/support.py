"""Helpers for building and comparing small DataFrames in the corpus tests."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names the operators use internally. They are added to every test DataFrame to catch name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "spans",
    "fingerprint",
    "seed",
    "rule",
    "node",
    "vector",
    "n_tokens",
    "token_ids",
    "_lane",
)


def create_test_df(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return (
        spark.createDataFrame(arrow_table, schema)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def documents(spark, rows):
    return create_test_df(spark, "doc_id bigint, text string", rows)


def create_pages_df(spark, rows):
    return create_test_df(spark, "page_id bigint, url string, html string", rows)


def with_edge_case_rows(texts):
    """Assign IDs to the texts and append null and blank texts, null IDs, a duplicate row and a duplicate ID."""
    rows = list(enumerate([*texts, None, "", " \n"]))
    return [
        *rows,
        rows[0],
        (0, texts[1]),
        (None, texts[0]),
        (None, texts[1]),
        (None, None),
    ]


def to_multiset(rows):
    """Count the occurrences of each row in a DataFrame or iterable, converting lists to hashable tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def generate_random_texts(rng, fragments, count, max_fragments):
    """Generate `count` texts by concatenating randomly chosen `fragments`."""
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]
