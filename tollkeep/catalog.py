"""Discover built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "backup",
    "reports",
    "rawfiles",
    "history",
    "audits",
    "analytics",
    "models",
    "steps",
)


def discover_queries(*subjects: str) -> dict[str, Query]:
    """Return public ``(spark, data_dir)`` functions from the given subjects' ``queries`` modules (default: all)."""
    modules = (
        import_module(f"tollkeep.plans.{subject}.queries")
        for subject in subjects or SUBJECTS
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
