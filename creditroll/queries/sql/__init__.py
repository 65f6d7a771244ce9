"""DuckDB reference SQL for independently validating the query results.

Each file is named after its result. It reads from the input tables or references other files' results by name.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def _load_sql_files() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def names() -> list[str]:
    """Return the sorted names of the results that have a SQL file."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a result. Expects views named after the input tables."""
    sql_by_name = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = sorted(
            set(re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[cte_name]))
            & sql_by_name.keys()
        )
        pending += dependencies[cte_name]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
