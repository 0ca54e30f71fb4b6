"""Reference DuckDB SQL that the tests use to verify query results.

Each statement is stored next to its query as ``<query>.sql``. Files named ``_<view>.sql`` define shared views.
The statements target small tables and favour being easy to verify over scalability.
"""

from __future__ import annotations

import re
from pathlib import Path


def build_sql_statements() -> dict[str, str]:
    """Build a self-contained SQL statement per query name. Each reads from views named after the input tables."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }
    views = {
        name.removeprefix("_"): sql
        for name, sql in sql_by_name.items()
        if name.startswith("_")
    }

    def inline_views(sql: str) -> str:
        dependencies = [name for name in views if re.search(rf"\b{name}\b", sql)]
        ctes = ",\n".join(
            f"{name} AS MATERIALIZED (\n{inline_views(views[name])})"
            for name in dependencies
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql

    return {
        name: inline_views(sql)
        for name, sql in sql_by_name.items()
        if not name.startswith("_")
    }
