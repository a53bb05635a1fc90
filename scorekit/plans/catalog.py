"""Catalog for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorekit.plans import (
    evaluation,
    features,
    loading,
    profiling,
    scoring,
    streams,
    training,
    workflows,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    workflows,
    loading,
    features,
    profiling,
    scoring,
    evaluation,
    training,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
