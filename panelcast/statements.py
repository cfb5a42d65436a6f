"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each is stored in a ``sql`` directory next to its query and is written for clarity, not speed. Tests run
them against the input tables and compare the results with Spark's. A statement may reference others by
name; ``load_statement`` prepends those dependencies as common table expressions (CTEs).
"""

import re
from importlib import resources

_PACKAGES = ("panelcast.plans", "panelcast.streaming")


def load_all_statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file name without the extension."""
    sql_files = [
        file
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in sql_files
    }


def resolve_statement_dependencies(name: str) -> dict[str, str]:
    """Return the statement ``name`` and its transitive dependencies in topological order."""
    statements, resolved = load_all_statements(), {}

    def visit(statement_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", statements[statement_name]
        ):
            if dependency in statements and dependency not in resolved:
                visit(dependency)
        resolved[statement_name] = statements[statement_name]

    visit(name)
    return resolved


def load_statement(name: str) -> str:
    """Return a self-contained statement over the input tables, with its dependencies included as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)"
        for cte_name, sql in resolve_statement_dependencies(name).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
