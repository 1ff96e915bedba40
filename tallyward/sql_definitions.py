"""Reference queries in DuckDB SQL, used to validate job outputs.

Each statement is stored in the ``sql`` folder next to its job, and favours obvious correctness over
performance. A first line ``-- uses: a, b`` declares the statements it reads as tables. ``{{name}}``
inlines another statement as a subquery; CTEs in the enclosing statement override any of its
dependencies with the same name.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from importlib import resources

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    folders = (
        resources.files(f"tallyward.{name}") / "sql" for name in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def _resolve_dependencies(name: str, provided: Collection[str]) -> list[str]:
    """Return ``name`` and its dependencies in topological order, skipping ``provided`` tables."""
    if name in provided:
        return []
    first_line = _load_statements()[name].partition("\n")[0]
    deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    upstream = (
        step for dep in deps for step in _resolve_dependencies(dep.strip(), provided)
    )
    return list(dict.fromkeys([*upstream, name]))


def _expand_statement(name: str) -> str:
    sql = _load_statements()[name]
    cte_names = re.findall(r"(\w+) AS \(", sql)
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({sql_definition(match[1], cte_names)})", sql
    )


def has_sql_definition(name: str) -> bool:
    return name in _load_statements()


def sql_definition(name: str, provided: Collection[str] = ()) -> str:
    """Build one query over the input tables, treating ``provided`` steps as existing tables."""
    ctes = ",\n".join(
        f"{step} AS (\n{_expand_statement(step)})"
        for step in _resolve_dependencies(name, provided)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
