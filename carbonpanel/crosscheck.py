"""Reference DuckDB SQL used to cross-check the Spark query results in tests.

Each package has one file per query in its `sql` directory. A file references the landed tables by
name and can include another file as a subquery with `$name`. Production jobs never run this SQL.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all queries that have reference SQL."""
    return set(_find_sql_files())


def statement(name: str) -> str:
    """Render a query's reference SQL, recursively inlining included files as subqueries."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"(\n{statement(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)
