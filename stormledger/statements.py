"""Reference SQL queries for validating job output against DuckDB.

Each query is a file ``<package>/sql/<name>.sql`` over the input tables, written for clarity rather than scale.
A ``-- uses: a, b`` line declares its dependencies: other queries that it reads as tables.
"""

import re
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement_names() -> list[str]:
    return list(_files())


def build_statement(name: str) -> str:
    """Build a single query for the named statement, with its dependencies as common table expressions."""
    files, ctes = _files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH RECURSIVE " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
