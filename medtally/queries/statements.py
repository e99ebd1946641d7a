"""Reference implementations of the queries in DuckDB SQL.

The statements in ``sql/`` share no code with the Spark jobs, and the tests compare their results. They
also serve as a concise, exact specification of each query's output. A statement declares its
dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a single query for statement ``name``, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
