"""Single-node reference queries (DuckDB dialect) that define the expected output of each job.

The tests compare each job with the SQL file of the same name. The queries favour clarity and
correctness over performance. Each file declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def load_query(name: str) -> str:
    """Build a self-contained query over the source tables, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for dependency in " ".join(
            re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
        ).split():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
