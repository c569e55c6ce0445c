"""Predefined queries over a data folder. Each is a function (spark, folder) -> DataFrame.

Queries that can be expressed in SQL have a DuckDB equivalent in sql/<name>.sql, and the tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files(__name__) / "sql"


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_duckdb_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding each ${ref} into a parenthesized subquery."""
    template = Template((_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{load_duckdb_sql(ref)})" for ref in template.get_identifiers()}
    )
