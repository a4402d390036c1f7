"""Discover the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    effects,
    evaluation,
    live,
    loading,
    profiling,
    recommending,
    splitting,
    structure,
)

QUERY_MODULES = (
    loading,
    splitting,
    profiling,
    effects,
    evaluation,
    recommending,
    structure,
    live,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
