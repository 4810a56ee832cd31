"""Load the reference SQL stored next to the jobs, which computes their results independently."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Return the DuckDB query in ``<name>.sql``, which reads views named after the input tables.

    An ``{other}`` placeholder refers to the result of ``other.sql``, included once as a CTE.
    """
    ctes: dict[str, str] = {}

    def resolve_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
            ctes[cte_name] = re.sub(
                r"\{([a-z_]+)\}", lambda match: resolve_cte(match[1]), sql
            )
        return f"(FROM {cte_name})"

    resolve_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
