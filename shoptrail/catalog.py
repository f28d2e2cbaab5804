"""Registry of named queries. Each takes a SparkSession and a data folder and returns a DataFrame.

Each package defines its queries in ``queries.py``. Where a query can be expressed in plain SQL,
the package's ``sql`` folder holds a DuckDB reference implementation that the tests compare against.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "ingest",
    "timings",
    "maintenance",
    "analytics",
    "streaming",
    "graph",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = [import_module(f"shoptrail.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_duckdb_statements() -> dict[str, str]:
    """Return the available DuckDB SQL by query name. A ``_sql`` variant shares its report's SQL."""
    statements = {}
    for name, query in queries().items():
        package = query.__module__.rpartition(".")[0]
        sql_file = resources.files(package) / "sql" / f"{name.removesuffix('_sql')}.sql"
        if sql_file.is_file():
            statements[name] = sql_file.read_text(encoding="utf-8")
    return statements
