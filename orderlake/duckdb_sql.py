"""DuckDB reference SQL that defines the packaged queries' results independently of Spark."""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS = Path(__file__).with_name("shared_views.sql")


def has_sql(query: Callable) -> bool:
    """Return whether the query has reference SQL; models and estimates have no exact equivalent."""
    return _get_sql_path(query).exists()


def read_query_sql(query: Callable) -> str:
    """Read the ``.sql`` file named after the query, located next to the query's module."""
    return _get_sql_path(query).read_text(encoding="utf-8")


def build_query_sql(query: Callable) -> str:
    """Return the SQL from :func:`read_query_sql` with the shared views prepended."""
    return with_shared_views(read_query_sql(query))


def with_shared_views(statement: str) -> str:
    """Prepend the shared views so that the statement depends only on the archived tables."""
    return f"{_SHARED_VIEWS.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
