"""Catalog of built-in queries by name. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "sources.queries",
    "operators.queries",
    "operators.steps",
    "plans.queries",
    "audit.queries",
    "ledger.queries",
    "insights.queries",
    "models.queries",
    "incremental.queries",
    "streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public DataFrame-returning functions, keyed by name."""
    modules = (import_module(f"{__package__}.{name}") for name in _QUERY_MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and member.__annotations__["return"] == "DataFrame"
    }
