"""Discovery of built-in queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import (
    archive,
    catchup,
    dashboards,
    documents,
    estimates,
    orders,
    rollups,
    steps,
    streams,
)

_QUERY_MODULES = (
    catchup,
    rollups,
    steps,
    documents,
    orders,
    archive,
    dashboards,
    streams,
    estimates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }
