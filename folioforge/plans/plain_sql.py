"""Build DuckDB statements from the ``.sql`` templates stored alongside the queries.

A template can reference another template's result as a table of the same name. It can also inline
a complete statement with ``$name``, to run it on inputs overridden by an enclosing ``WITH``, or
with ``$name('2025-05-30')`` to run it with a different ``$as_of``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from folioforge.functions.text import WHITE_SPACE
from folioforge.plans.tables import AS_OF

_CONSTANTS = {
    "white_space": " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE),
    "decimal_number": r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'",
}


def names() -> set[str]:
    """Return the names of all SQL templates."""
    return set(_load_sql_files())


def build_statement(name: str, as_of: str = str(AS_OF)) -> str:
    """Build a self-contained statement over the input tables, with dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_render_template(cte_name, as_of)})"
        for cte_name in _resolve_dependencies(name)
    )
    definitions = ",\n".join(ctes)
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the template's transitive dependencies in topological order, followed by ``name``."""
    tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
    dependencies = [
        dep
        for table in tables
        if table in _load_sql_files()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def _render_template(name: str, as_of: str) -> str:
    constants = _CONSTANTS | {"as_of": f"DATE '{as_of}'"}

    def expand_placeholder(placeholder: re.Match[str]) -> str:
        name, as_of_override = placeholder.groups()
        return (
            f"({constants.get(name) or build_statement(name, as_of_override or as_of)})"
        )

    return re.sub(
        r"\$(\w+)(?:\('([-0-9]+)'\))?", expand_placeholder, _load_sql_files()[name]
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.rglob("*.sql")
    }
