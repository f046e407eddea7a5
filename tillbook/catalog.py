"""Job discovery and lookup by name.

Each area has a ``jobs`` module whose public functions take ``(spark, data_dir)`` and return a
DataFrame. If a job can be expressed in plain SQL, ``sql/<job>.sql`` next to that module contains
the equivalent DuckDB query over the input tables.
"""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = ("reports", "integrity", "changes", "feed", "analytics", "models", "streaming")


def jobs(areas: Sequence[str] = AREAS) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions in the given areas, keyed by name."""
    jobs_by_name = {}
    for area in areas:
        module = import_module(f"tillbook.{area}.jobs")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                jobs_by_name[name] = member
    return jobs_by_name


def equivalent_sql(areas: Sequence[str] = AREAS) -> dict[str, str]:
    """Return the SQL equivalents of jobs run with default parameters, keyed by job name."""
    statements = {}
    for area in areas:
        sql_dir = resources.files(f"tillbook.{area}") / "sql"
        for file in sql_dir.iterdir() if sql_dir.is_dir() else []:
            if file.name.endswith(".sql"):
                statements[file.name.removesuffix(".sql")] = file.read_text(
                    encoding="utf-8"
                )
    return dict(sorted(statements.items()))
