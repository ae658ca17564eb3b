"""Discover named queries: the public functions `(spark, data_dir) -> DataFrame` in each `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("operators", "plans", "streaming", "audits", "analytics", "models")


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    modules = [
        importlib.import_module(f"barwright.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
