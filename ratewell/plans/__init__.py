"""Predefined queries with the signature ``query(spark, data_dir)`` over a directory of ``<table>.parquet`` inputs.

Queries that write use a scratch directory and return the data read back from it, so inputs are never modified.
The ``*_SQL`` constant next to a query is its DuckDB equivalent; the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                queries[name] = function
    return queries
