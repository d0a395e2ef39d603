"""The library's queries by name. A query maps a session and a source location to a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Every public function that these modules define is a query.
_QUERY_MODULES = (
    "cartlens.plans.ingest.queries",
    "cartlens.plans.sales.queries",
    "cartlens.plans.sales.steps",
    "cartlens.plans.mart.queries",
    "cartlens.plans.mart.steps",
    "cartlens.plans.refresh.queries",
    "cartlens.plans.profiles.queries",
    "cartlens.plans.insights.queries",
    "cartlens.plans.changes.queries",
    "cartlens.streaming.queries",
    "cartlens.learning.queries",
)


def get_all_queries() -> dict[str, Query]:
    """Every query under its function's name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
