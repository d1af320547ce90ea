"""Reference SQL for validating query results with DuckDB.

Each package has one `sql/<name>.sql` per result, written in plain SQL that is not tuned for scale. A statement
may select from the input tables and from other statements by name.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def load_statements(folder: Path = Path(__file__).parent) -> dict[str, str]:
    """Load all SQL statements under `folder`, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.rglob("*.sql"))
    }


def compose_statement(name: str, statements: Mapping[str, str]) -> str:
    """Build a query that needs only the input tables by inlining the named statement's dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[cte_name]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = statements[cte_name]

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
