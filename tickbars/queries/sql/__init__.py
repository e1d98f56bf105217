"""DuckDB reference SQL for the queries that have exact results.

The statements are written for readability on a single machine rather than for scale, and the tests
validate the Spark jobs against them. ``{{name}}`` expands to the subquery in ``shared/<name>.sql``.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)
_SUFFIX = ".sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX)
    )


def load_query_sql(name: str) -> str:
    """Load a query's SQL and expand its placeholders. It expects views named after the tables."""
    template = _SQL_DIR.joinpath(name + _SUFFIX).read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_query_sql('shared/' + match[1])})",
        template,
    )
