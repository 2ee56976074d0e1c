"""DuckDB reference queries that define each job's expected output.

The queries are stored in a ``sql`` directory next to each job's code. They are not optimized for
scale, which keeps them short and exact. Tests compare job output against their results.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def plain_sql(job: Callable) -> str | None:
    """Return a job's reference query on the catalog tables, or None if it has no SQL equivalent."""
    sql_file = resources.files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
