"""Discover named queries and their settings."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from outlay.queries import (
    auditing,
    deliveries,
    loading,
    modelling,
    publishing,
    reporting,
    streams,
)

TOPICS = (loading, deliveries, publishing, reporting, auditing, streams, modelling)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_default_settings(query: Callable[..., DataFrame]) -> dict[str, int]:
    """Return the defaults of a query's keyword-only parameters, such as ``k`` for a ranking."""
    return inspect.getfullargspec(query).kwonlydefaults or {}
