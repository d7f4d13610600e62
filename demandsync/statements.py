"""Load the DuckDB reference SQL for the jobs from the `sql` directories in their packages.

The statements favour clarity over speed and share no code with the jobs, so they serve as an
independent check on the results. A statement can reference another with a `{name}` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


@cache
def _load_sql_templates() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("demandsync.plans", "demandsync.streaming")
        for file in files(package).joinpath("sql").iterdir()
        if file.name.endswith(".sql")
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_templates())


def render_statement(name: str) -> str:
    """Render a self-contained statement, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            ctes[cte_name] = _PLACEHOLDER.sub(
                lambda match: add_cte(match[1]), _load_sql_templates()[cte_name]
            )
        return cte_name

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
