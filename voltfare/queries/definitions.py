"""Reference implementations of the queries in DuckDB SQL.

These definitions favour clarity over speed and share no code with the Spark jobs, so comparing results validates both.
A file declares its dependencies in a ``-- uses: a, b`` line. A file named after a query defines its full result.
When some columns have no exact expected value, such as model forecasts and cluster labels, a file with a different
name defines the remaining columns.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_definitions())


def sql(name: str) -> str:
    """Build a self-contained query over the input tables for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order."""
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_sql_definitions()[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
