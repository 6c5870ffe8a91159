"""Reference queries in DuckDB SQL for validating job outputs independently.

Each package stores its statements in `sql/`, one SELECT per file. A statement references the input tables by name
and may reference any other statement by its file name.
"""

import re
from functools import cache
from pathlib import Path

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    sources = [
        source
        for source in _SOURCE_TABLE_PATTERN.findall(_load_statements()[name])
        if source in _load_statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dependency
                    for source in sources
                    for dependency in _resolve_dependencies(source)
                ),
                name,
            ]
        )
    )


def spec_names() -> set[str]:
    return set(_load_statements())


def spec_sql(name: str) -> str:
    """Build a single query for the statement `name`, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
