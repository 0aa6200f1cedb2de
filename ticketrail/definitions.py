"""Reference DuckDB SQL queries that define each exact job's expected output with default settings.

The queries live in the ``sql`` directory next to each job's code. They favour clear correctness over speed,
and the tests compare the Spark jobs against them. A ``-- Uses: a, b`` line declares the other queries that
a query reads as tables.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PREFIX = "-- Uses: "


def has_definition(name: str) -> bool:
    """Return whether a job has a reference query. Jobs that return estimates, samples or predictions do not."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load a job's reference query as a self-contained statement over the input tables."""
    return with_dependencies(_read_sql(name))


def with_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs, in topological order."""
    cte_names = [*TopologicalSorter(_build_dependency_graph(statement)).static_order()]
    ctes = "".join(f"{name} AS (\n{_read_sql(name)}),\n" for name in cte_names)
    return f"WITH {ctes}result AS (\n{statement})\nSELECT * FROM result"


def _build_dependency_graph(statement: str) -> dict[str, list[str]]:
    graph = {}
    for name in _parse_direct_dependencies(statement):
        graph |= {
            name: _parse_direct_dependencies(_read_sql(name))
        } | _build_dependency_graph(_read_sql(name))
    return graph


def _parse_direct_dependencies(statement: str) -> list[str]:
    lines = (line for line in statement.splitlines() if line.startswith(_USES_PREFIX))
    return [
        dependency
        for line in lines
        for dependency in line.removeprefix(_USES_PREFIX).split(", ")
    ]


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
