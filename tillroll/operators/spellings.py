"""Standardise codes and outlet ids that differ from their canonical form only in surrounding whitespace or ASCII case."""

from functools import reduce
from operator import add, or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.joins import count_by_key_and_salt, salted_lookup_join
from tillroll.schema import DIMENSIONS, STRING, TRANSACTION, build_schema
from tillroll.sources.scratch import materialise

CHANGE_LOG_SCHEMA = build_schema(order_id=STRING, column=STRING, old=STRING, new=STRING)

# Code lists of up to this many bytes are broadcast; larger ones use a salted join to handle skewed keys.
MAX_BROADCAST_BYTES = 1 << 20

_STANDARDISED_COLUMNS = ("outlet_id", *DIMENSIONS)


def standardise(
    transactions: DataFrame,
    codes: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return standardised transactions, each with its `changes` and its count of `unresolved` dimensions.

    An invalid dimension value is replaced by the smallest code with the same normalised form, if any. An outlet id is
    replaced by the most frequent trimmed spelling with the same normalised form, with ties going to the smallest.
    """
    df = salted_lookup_join(
        transactions,
        materialise(_find_outlet_id_variants(transactions)),
        "outlet_id",
        "order_id",
    )

    can_broadcast = (
        codes.agg(F.zeroifnull(F.sum(F.octet_length("code") + 1))).first()[0]
        <= max_broadcast_bytes
    )
    # Use one lookup table for all dimensions, so that their joins share a single broadcast.
    code_lookup = (
        codes.filter(F.col("dim").isin(*DIMENSIONS))
        .groupBy("dim", _code_lookup_key(F.col("dim"), "code").alias("likeness"))
        .agg(F.collect_set("code").alias("codes"))
    )
    new_values = {"outlet_id": F.coalesce("usual_outlet_id", "outlet_id")}
    for dim in DIMENSIONS:
        lookup_columns = ["likeness", F.col("codes").alias(f"{dim}_codes")]
        df = df.withColumn("likeness", _code_lookup_key(F.lit(dim), dim))
        if can_broadcast:
            df = df.join(
                F.broadcast(code_lookup.select(lookup_columns)), "likeness", "left"
            )
        else:
            dim_lookup = code_lookup.filter(F.col("dim") == dim).select(lookup_columns)
            df = salted_lookup_join(materialise(df), dim_lookup, "likeness", "order_id")
        needs_correction = ~F.array_contains(f"{dim}_codes", F.col(dim))
        new_values[dim] = F.when(
            needs_correction, F.array_min(f"{dim}_codes")
        ).otherwise(F.col(dim))

    def build_change_entry(name: str) -> Column:
        entry = F.struct(
            F.lit(name).alias("column"),
            F.col(name).alias("old"),
            new_values[name].alias("new"),
        )
        return F.when(new_values[name] != F.col(name), entry)

    is_changed = reduce(
        or_, (new_values[name] != F.col(name) for name in _STANDARDISED_COLUMNS)
    )
    unresolved_flags = (
        (F.isnotnull(dim) & F.isnull(f"{dim}_codes")).cast("int") for dim in DIMENSIONS
    )
    return df.select(
        *(new_values.get(name, F.col(name)).alias(name) for name in TRANSACTION.names),
        F.when(
            is_changed,
            F.array_compact(F.array(*map(build_change_entry, _STANDARDISED_COLUMNS))),
        )
        .otherwise(F.array())
        .alias("changes"),
        reduce(add, unresolved_flags).alias("unresolved"),
    )


def _find_outlet_id_variants(transactions: DataFrame) -> DataFrame:
    """Return the outlet ids that differ from their canonical `usual_outlet_id`, with one row per id and join salt."""
    counts = count_by_key_and_salt(transactions, "outlet_id", "order_id")
    most_frequent = F.min(F.struct(-F.col("uses"), "spelling")).over(
        Window.partitionBy("likeness")
    )
    return (
        counts.withColumns(
            {
                "spelling": _trim_whitespace("outlet_id"),
                "likeness": _normalise_text("outlet_id"),
            }
        )
        .repartition("likeness")
        .withColumn(
            "uses", F.sum("count").over(Window.partitionBy("likeness", "spelling"))
        )
        .select(
            "outlet_id", "_lane", most_frequent["spelling"].alias("usual_outlet_id")
        )
        .filter("usual_outlet_id != outlet_id")
    )


def _trim_whitespace(column: str) -> Column:
    return F.btrim(column, F.lit(" \t\n\r"))


def _normalise_text(column: str) -> Column:
    return F.translate(_trim_whitespace(column), ascii_uppercase, ascii_lowercase)


def _code_lookup_key(dim: Column, column: str) -> Column:
    return F.concat(dim, F.lit(":"), _normalise_text(column))
