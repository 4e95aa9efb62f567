"""Discover the built-in queries by name.

Each package has a ``queries`` module of functions that take a session and a folder of raw tables
and return a DataFrame. Queries write only to scratch storage, never to the input folder.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "analytics",
    "learning",
    "quality",
    "models",
    "plans",
    "sources",
    "operators",
    "functions",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    modules = [import_module(f"curbline.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
