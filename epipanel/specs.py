"""Reference SQL specs for the queries, in DuckDB's dialect.

Each package keeps one ``sql/<query>.sql`` file next to the query's implementation. Specs are
written for clarity rather than speed, and the tests compare every query with its spec. A
``-- uses: a, b as c`` directive makes other specs available as CTEs, under their own names or
under an alias that a downstream spec expects.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists."""
    return name in _SPEC_FILES


def spec_sql(name: str) -> str:
    """Return a spec as a self-contained SQL statement that reads only the source tables."""
    ctes: dict[str, str] = {}
    _resolve_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Add a spec and its transitive dependencies to ``ctes`` in topological order."""
    sql = _SPEC_FILES[name].read_text(encoding="utf-8")
    directives = [
        line.removeprefix(_USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    ]
    for entry in filter(None, ",".join(directives).split(",")):
        dependency, _, alias = entry.strip().partition(" as ")
        if has_spec(dependency):
            _resolve_dependencies(dependency, ctes)
        if alias:
            ctes.setdefault(alias, f"SELECT * FROM {dependency}\n")
    ctes.setdefault(name, sql)
