"""Discover the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voltfare import queries


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each query subpackage, keyed by name."""
    package_names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if module.ispkg
    )
    return {
        name: function
        for package in map(importlib.import_module, package_names)
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
