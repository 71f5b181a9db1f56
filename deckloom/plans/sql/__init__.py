"""DuckDB SQL reference implementations of the relational jobs. Tests compare each job with its reference query.

Each file contains one SELECT over the input tables and other SQL files, which it references by name as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build a self-contained statement from the named SQL file, inlining its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte: str) -> None:
        query = (files(__name__) / f"{cte}.sql").read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if table not in ctes and (files(__name__) / f"{table}.sql").is_file():
                add_cte(table)
        ctes[cte] = query

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{query})" for cte, query in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
