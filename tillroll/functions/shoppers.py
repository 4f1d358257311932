"""Predicates on a transaction's shopper. Codes must match exactly, and a null code evaluates to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_new() -> Column:
    """Return whether the shopper is marked as new."""
    return F.col("sty") == "NEW"


def is_returning() -> Column:
    """Return whether the shopper is marked as returning."""
    return F.col("sty") == "RETURNING"


def is_cross_border() -> Column:
    """Return whether the card's issuing country differs from the shopper's location."""
    return F.col("sloc") != F.col("cic")
