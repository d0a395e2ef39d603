"""Reference SQL definitions of the queries, for DuckDB.

Each file lives in the `sql` folder next to its query, shares its name, and references the raw
tables by name. They are written for clarity rather than speed, and the tests compare the Spark
results against them. A `-- uses: a, b AS c` directive includes other definitions as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Approximate queries and ML models do not."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(definition: str, alias: str = "") -> None:
        sql = _SQL_FILES[definition].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(*dependency.split(" AS "))
        ctes.setdefault(alias or definition, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
