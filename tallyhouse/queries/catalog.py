"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    anomalies,
    customers,
    dashboard,
    loading,
    models,
    processing,
    reports,
    streams,
    warehouse,
)

_QUERY_MODULES = (
    processing,
    loading,
    warehouse,
    reports,
    dashboard,
    anomalies,
    customers,
    streams,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
