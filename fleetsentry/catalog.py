"""Catalog of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans.ingest",
    "plans.detection",
    "plans.fleet",
    "plans.performance",
    "plans.network",
    "plans.search",
    "jobs",
    "models",
    "streaming",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    """Return the queries from each package's `queries` module, keyed by name."""
    modules = (import_module(f"fleetsentry.{package}.queries") for package in _PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def read_equivalent_sql(query: Query) -> str | None:
    """Read a query's DuckDB equivalent from the adjacent `sql` directory, if one exists."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
