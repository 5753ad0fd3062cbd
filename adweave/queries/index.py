"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adweave.queries import (
    engagement,
    geocoding,
    identity,
    loading,
    models,
    profiles,
    reports,
    streams,
    tags,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    reports,
    engagement,
    identity,
    tags,
    profiles,
    geocoding,
    streams,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, folder)`` functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
