"""Reference SQL definitions of the query results, used for documentation and tests.

Each domain package has one DuckDB statement per result in its ``sql`` directory. A statement
declares its dependencies on a ``-- uses:`` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    matches = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise KeyError(
            f"expected one SQL definition named {name!r}, found {len(matches)}"
        )
    return matches[0].read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _read_sql(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's dependencies as CTEs, so that it only requires the raw tables."""
    ctes = [
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def load_definition(name: str) -> str:
    """Load the SQL definition ``name`` with its dependencies inlined, ready to run."""
    return inline_dependencies(_read_sql(name))
