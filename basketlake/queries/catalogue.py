"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlake.queries import (
    affinity,
    checks,
    loads,
    models,
    publications,
    recommendations,
    refreshes,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        loads,
        publications,
        refreshes,
        checks,
        sales,
        affinity,
        recommendations,
        models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
