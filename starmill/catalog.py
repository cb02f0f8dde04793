"""Query registry. Queries take a session and a data directory, and are defined in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "serving",
    "quality",
    "analytics",
    "learning",
)


def named_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name."""
    return collect_queries(
        import_module(f"starmill.{package}.queries") for package in _PACKAGES
    )


def collect_queries(modules: Iterable[ModuleType]) -> dict[str, Query]:
    """Collect the public functions defined in ``modules`` by name, excluding imported functions."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
