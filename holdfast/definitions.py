"""Reference SQL for job results, in the DuckDB dialect.

Each ``sql/<job>.sql`` next to the jobs is an equivalent query written for simplicity, not scale.
It reads the input tables as views of the same name. Tests compare each job with its reference query.
A ``{{name}}`` placeholder expands to the query in ``name.sql``, wrapped in parentheses.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        name for name, path in _find_sql_files().items() if path.parent.name == "sql"
    )


def sql_definition(name: str) -> str:
    """Return the SQL for a job or shared subquery, with includes expanded recursively."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{sql_definition(match[1])})", template
    )
