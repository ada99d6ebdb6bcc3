"""Load the reference SQL that a query is tested against.

Each statement is stored in ``sql/<query name>.sql`` next to the query's module and runs in DuckDB over the data
folder's tables. Statements may use the typed feeds and the normalized model, which are defined once in
``preparation/sql/typed_feeds.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_TYPED_FEEDS_SQL_PATH = (
    Path(__file__).parent / "preparation" / "sql" / "typed_feeds.sql"
)


def load_cross_check_sql(query: Callable, name: str | None = None) -> str | None:
    """Return a query's full reference SQL, or None if it has none. ``name`` defaults to the function name."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{name or query.__name__}.sql"
    if not path.exists():
        return None
    return f"{_TYPED_FEEDS_SQL_PATH.read_text('utf-8')}\nSELECT * FROM (\n{path.read_text('utf-8')}\n)"
