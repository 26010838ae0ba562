"""Reference DuckDB SQL for validating query results independently.

A query's SQL files live in the `sql` folder next to its module. A query with a fixed result has a
file of the same name. The others have SQL for the exact values they are evaluated against. All
statements assume the default dates and may use the warehouse tables and the shared definitions in
their folder's `terms.sql`, falling back to the one in `edgemeter/sql`.
"""

from collections.abc import Callable
from importlib.resources import files


def load_duckdb_sql(query: Callable, name: str | None = None) -> str | None:
    """Load a query's reference SQL as a self-contained statement, or return None if missing.

    `name` selects the SQL file and defaults to the query's name.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_path = files(package) / "sql" / f"{name or query.__name__}.sql"
    if not sql_path.is_file():
        return None
    terms_path = files(package) / "sql" / "terms.sql"
    if not terms_path.is_file():
        terms_path = files("edgemeter") / "sql" / "terms.sql"
    return f"{terms_path.read_text('utf-8')}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
