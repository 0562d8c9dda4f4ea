"""Reference SQL that documents each query's result and serves as a test oracle for the Spark jobs.

Each statement is stored in the `sql` folder of its query's package. Statements run on DuckDB against views
named after the tables, and a `{name}` placeholder expands to another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def statement(name: str, *extra_roots: Path) -> str:
    """Load a SQL statement and expand its subqueries. `extra_roots` are additional package roots to search."""
    roots = (Path(__file__).parent, *extra_roots)
    sql_paths = [path for root in roots for path in root.glob(f"*/sql/{name}.sql")]
    if not sql_paths:
        raise KeyError(f"No SQL statement is named {name}.")
    template = sql_paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\{(\w+)\}", lambda match: f"(\n{statement(match[1], *extra_roots)})", template
    )
