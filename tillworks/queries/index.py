"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "jobs",
    "quality",
    "customers",
    "fraud",
    "engagement",
    "sales",
    "products",
    "storage",
    "streams",
    "estimates",
    "predictions",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (import_module(f"tillworks.queries.{topic}") for topic in TOPICS)
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
