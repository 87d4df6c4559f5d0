"""Registry of named queries."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from reelworks.queries import (
    delivery,
    files,
    preparation,
    quality,
    reports,
    service,
    streams,
    words,
)

_MODULES = (
    files,
    preparation,
    quality,
    reports,
    delivery,
    words,
    service,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
