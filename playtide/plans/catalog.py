"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playtide.plans import (
    backtests,
    charts,
    cleaning,
    collection,
    exports,
    features,
    merges,
    models,
    profiling,
    reports,
    streams,
)

_MODULES = (
    collection,
    exports,
    cleaning,
    profiling,
    reports,
    charts,
    features,
    models,
    backtests,
    merges,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
