"""Discover the built-in queries and load the SQL for their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wayfare import queries

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def load_expected_sql(name: str) -> str | None:
    """Load the DuckDB SQL that computes a query's expected result from the input tables.

    Returns None if the query has no SQL file. Each ``{{other}}`` placeholder is expanded to the
    contents of ``other.sql`` as a subquery.
    """
    sql_files = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

    def render_sql(stem: str) -> str:
        template = sql_files[stem].read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
        )

    return render_sql(name) if name in sql_files else None
