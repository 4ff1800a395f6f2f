"""Built-in jobs, grouped by data domain.

A job takes its inputs, target and settings as arguments. Its companion query is a function of
``(spark, data_dir)`` that runs the job with standard settings against a directory of tables and
returns the result. If the result can be expressed in SQL, a DuckDB reference statement is stored
in the same directory as ``<query name>.sql``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    modules = pkgutil.walk_packages(__path__, f"{__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that defines a query's expected result, or None if there is none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
