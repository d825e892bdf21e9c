"""Catalog of predefined queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import dashboard, predictions, reports, storage, streams, topic

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in (streams, storage, topic, dashboard, reports, predictions)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
