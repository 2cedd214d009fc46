"""Discover the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventstrata.plans import (
    activity,
    estimates,
    ingest,
    layers,
    merges,
    predictions,
    purchases,
    quality,
    removals,
    runs,
    streams,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    runs,
    ingest,
    layers,
    merges,
    removals,
    quality,
    users,
    activity,
    purchases,
    streams,
    estimates,
    predictions,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }
