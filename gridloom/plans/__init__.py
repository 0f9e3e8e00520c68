"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the underlying job to
choose the output path. The ``.sql`` files next to the queries define their expected results in DuckDB SQL.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "ingest",
    "quality",
    "features",
    "reports",
    "history",
    "estimates",
    "models",
    "streams",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [import_module(f"{__name__}.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def reference_sql(query_name: str) -> str:
    """Return the reference SQL for the named query. Raises ``KeyError`` if it has none."""
    for path in Path(__file__).parent.glob(f"*/{query_name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(query_name)
