"""Discover the predefined queries and their DuckDB SQL equivalents by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from radlake import queries

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = resources.files(queries)
_DEFINITIONS_FILE = "shared_definitions.sql"


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        if module_info.name == __name__:
            continue
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def with_definitions(statement: str) -> str:
    """Combine the shared definitions and ``statement`` into a single DuckDB statement."""
    return f"{(_ROOT / _DEFINITIONS_FILE).read_text('utf-8')}\nSELECT * FROM (\n{statement}\n)"


def load_duckdb_statements() -> dict[str, str]:
    """Load the available DuckDB statements, keyed by query name. They run on views of the same tables."""
    paths = (
        path
        for folder in _ROOT.iterdir()
        if folder.is_dir()
        for path in folder.iterdir()
    )
    statements = {
        p.name.removesuffix(".sql"): p.read_text("utf-8")
        for p in paths
        if p.name.endswith(".sql")
    }
    return {
        name: with_definitions(statement)
        for name, statement in sorted(statements.items())
    }
