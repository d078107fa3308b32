"""Registry of the queries that can run on a snapshot, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "intake", "quality", "sales", "stock", "models", "streaming")


def snapshot_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each ``queries`` module. All take (spark, snapshot)."""
    modules = [import_module(f"tallylake.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
