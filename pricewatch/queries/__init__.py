"""Predefined queries over a folder of Parquet tables. Each is a function that takes ``(spark, data_dir)``.

``data_dir`` is treated as read-only. Queries that write use a copy of the warehouse in a new folder under
``spark.checkpoint.dir``. Each ``<name>_sql`` module implements the queries of ``<name>`` in DuckDB SQL, as an
independent reference that the tests compare results against.
"""

import importlib
import inspect
from collections.abc import Callable

QUERY_MODULES = ("files", "loading", "reports", "market", "learning", "streams")


def all_queries() -> dict[str, Callable]:
    """Return all query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
