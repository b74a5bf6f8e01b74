"""Discover the built-in queries and jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("spendline.plans", "spendline.jobs", "spendline.streaming")


def all_queries() -> dict[str, Query]:
    """Return every public ``(spark, folder)`` function in ``plans``, ``jobs`` and ``streaming``."""
    modules = [
        import_module(module.name)
        for package in _PACKAGES
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that reproduces the query's result from the input tables, if any."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
