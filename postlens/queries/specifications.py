"""Reference implementations of the queries in plain DuckDB SQL over the archive tables.

The statements are not designed to scale. They define the expected results, and the tests compare
each query against its reference SQL.
"""

from collections.abc import Callable
from importlib.resources import files


def get_reference_sql(query: Callable) -> str | None:
    """Return self-contained SQL for ``query``, or ``None`` if it has no SQL equivalent."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_shared_views(statement: str) -> str:
    """Wrap ``statement`` so that the views in ``shared_views.sql`` are in scope."""
    views = (files(__package__) / "shared_views.sql").read_text("utf-8")
    return f"{views}\nSELECT * FROM (\n{statement}\n)"
