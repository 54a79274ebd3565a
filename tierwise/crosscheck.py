"""Reference SQL for cross-checking query results on a second engine.

Each query's SQL is stored next to its module as ``<function name>.sql``. It is written for DuckDB,
runs against the export tables and uses the query's default parameters.
"""

import inspect
from collections.abc import Callable
from importlib import resources


def crosscheck_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no exact SQL equivalent."""
    package = inspect.getmodule(query).__package__
    if not package:
        return None
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
