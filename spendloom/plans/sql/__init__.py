"""DuckDB reference queries that tests use to verify each job's output from the input tables.

The SQL is deliberately naive (one window per PO line, pairwise joins) and independent of the
Spark code. A ``$name`` placeholder in a file expands to the query in ``name.sql``.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    return sorted(
        f.name.removesuffix(".sql")
        for f in files(__name__).iterdir()
        if ".sql" in f.name
    )


def render_query(name: str) -> str:
    """Return the named query with ``$name`` placeholders recursively expanded as subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{render_query(match[1])})", template
    )
