"""Discover the named queries and their DuckDB reference SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from txnrisk import plans

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return this package's public functions with the signature `(spark, data_dir)`, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def statement_of(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none. Only deterministic queries define it."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
