"""Reference DuckDB queries that define each job's expected output from the input tables.

The queries live in the `sql` directories next to the jobs. They compare all pairs, so they only suit small tables;
the tests validate the Spark jobs against them. A `-- uses:` directive lists the queries to read as tables, and an
`-- include:` directive inlines the text of another query.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    return sorted(_SQL_FILES)


def _load_sql(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"-- include: (\w+)\n", lambda match: _load_sql(match[1]), sql)


def _get_dependency_graph(name: str) -> dict[str, list[str]]:
    """Map this query and each of its transitive dependencies to their direct dependencies."""
    direct_deps = " ".join(re.findall(r"-- uses: (.*)", _load_sql(name))).split()
    return {name: direct_deps} | {
        key: value
        for dep in direct_deps
        for key, value in _get_dependency_graph(dep).items()
    }


def build_query(name: str) -> str:
    """Build a self-contained query with all of its dependencies as common table expressions (CTEs)."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_load_sql(cte_name)})"
        for cte_name in TopologicalSorter(_get_dependency_graph(name)).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
