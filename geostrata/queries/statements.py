"""Reference DuckDB SQL for the queries, written against views named after the input tables.

The statements in ``sql/`` favour clarity over performance. They document the expected results,
and the tests compare each query with its reference statement.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS_NAME = "shared_views"


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference statement."""
    return sorted(
        {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}
        - {_SHARED_VIEWS_NAME}
    )


def load_statement(name: str) -> str:
    """Load a query's reference SQL as a self-contained statement."""
    return with_shared_views(_read(name))


def with_shared_views(sql: str) -> str:
    """Prepend the shared view definitions, such as ``silver``, to ``sql``."""
    return f"{_read(_SHARED_VIEWS_NAME)}\nSELECT * FROM (\n{sql}\n)"


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
