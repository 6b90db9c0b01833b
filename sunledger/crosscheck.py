"""DuckDB reference queries for validating job output on small tables.

Each query is a `.sql` file next to the job it validates. A query that depends on other queries declares
them in a `-- builds on: first, second` line.
"""

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- builds on: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for line in _DEPENDENCY_PATTERN.findall(_load_sql_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(upstream for dep in deps for upstream in _resolve_dependencies(dep)),
                name,
            ]
        )
    )


def crosscheck_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_sql_statements())


def crosscheck_sql(name: str) -> str:
    """Build a self-contained query for `name` over the source tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
