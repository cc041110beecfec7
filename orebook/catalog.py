"""Catalog of built-in queries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "listings",
    "ingest",
    "claims",
    "publishing",
    "refresh",
    "history",
    "dashboard",
    "holders",
    "models",
    "steps",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each topic's `queries` module, keyed by name."""
    modules = (import_module(f"orebook.plans.{topic}.queries") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
