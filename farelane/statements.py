"""Reference SQL for the queries, in DuckDB's dialect.

The statements define the expected results that the Spark jobs are tested against, and favour
clarity over scalability. Each query's SQL is in ``sql/<query name>.sql`` next to its module and
uses the relations in ``sql/relations.sql``. The datasets must be registered under their names.
"""

from collections.abc import Callable
from importlib import resources


def get_query_sql(query: Callable) -> str | None:
    """Return the self-contained reference SQL for a query, or ``None`` if it has none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    query_file = resources.files(package).joinpath("sql", f"{query.__name__}.sql")
    if not query_file.is_file():
        return None
    relations_file = resources.files(__package__).joinpath("sql", "relations.sql")
    return f"{relations_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
