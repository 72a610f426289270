"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favour clarity and correctness over performance, and the tests validate the Spark jobs against them.
A ``${name}`` placeholder expands to the statement in ``name.sql`` as a subquery.
"""

import re
from importlib.resources import files


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements, including those used only as subqueries."""
    return {
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    }


def expand_placeholders(statement: str) -> str:
    """Recursively replace each ``${name}`` placeholder in ``statement`` with its subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"({render_duckdb_sql(match[1])})", statement
    )


def render_duckdb_sql(name: str) -> str:
    """Load the named statement and expand its placeholders into executable SQL."""
    return expand_placeholders(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
