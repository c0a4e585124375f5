"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickvault.plans import (
    alerting,
    analytics,
    dashboard,
    ingestion,
    lake,
    learning,
    operations,
    transport,
    warehouse,
)

_MODULES = (
    ingestion,
    transport,
    lake,
    warehouse,
    dashboard,
    analytics,
    alerting,
    operations,
    learning,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
