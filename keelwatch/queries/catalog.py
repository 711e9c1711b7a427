"""Discover the built-in queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from keelwatch import queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name.startswith("_"):
            continue
        module = import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and leading_params == ["spark", "data_dir"]:
                queries_by_name[name] = function
    return queries_by_name
