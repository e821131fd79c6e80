"""Lookup of named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "feature_jobs",
    "ingest",
    "storage",
    "cleaning",
    "indexing",
    "features",
    "quality",
    "training",
    "forecasting",
    "streams",
)

Query = Callable[..., DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_sql_statement(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has no SQL equivalent."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
