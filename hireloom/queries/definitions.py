"""Independent reference implementations of the queries, as plain DuckDB SQL in the `sql` directory.

A file may begin with `-- uses: a, b` to include shared CTEs from `sql/terms`. Queries that parse
HTML, CSV or JSON, compute approximations or train models have no reference SQL.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_query_sql(name: str) -> str:
    """Load the complete SQL for a query, which expects views named after the input tables."""
    return prepend_ctes((_SQL_DIR / f"{name}.sql").read_text("utf-8"))


def prepend_ctes(statement: str) -> str:
    """Prefix `statement` with the CTEs it depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_ctes(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_ctes(statement: str) -> dict[str, str]:
    """Recursively load the CTEs that `statement` uses, in dependency order."""
    ctes: dict[str, str] = {}
    if uses_match := re.match(r"-- uses: (.+)", statement):
        for name in uses_match[1].split(", "):
            sql = (_SQL_DIR / "terms" / f"{name}.sql").read_text("utf-8")
            ctes |= _resolve_ctes(sql) | {name: sql}
    return ctes
