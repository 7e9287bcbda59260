"""DuckDB reference implementations of the queries, used to validate results on small datasets.

Each ``.sql`` file uses the naive approach: per-vehicle rows, cross joins, a single window. It may depend on
other files, which it lists in a ``-- uses:`` line. ``$name`` is a parameter from ``DEFAULT_SQL_PARAMS``,
and ``{{file name=value}}`` inlines another file as a subquery with that parameter overridden.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

DEFAULT_SQL_PARAMS = {
    "seed": "42",
    "sales_shift": "0",
    "phev_fill": "0.18",
    "spaces_from": "private_parking_supply",
    "spaces_factor": "1",
    "clamp_shares": "false",
    "grow_sessions": "false",
}

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_statement(name: str, **params: str) -> str:
    """Load a ``.sql`` file and resolve its parameters and dependencies."""
    return resolve_sql_dependencies(
        SQL_FILES[name].read_text(encoding="utf-8"), **params
    )


def resolve_sql_dependencies(sql: str, **params: str) -> str:
    """Render the ``sql`` template and prepend its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def render(query: str) -> str:
        query = Template(query).substitute(DEFAULT_SQL_PARAMS, **params)
        for name in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", query, re.MULTILINE))
        ):
            if name not in ctes:
                ctes[name] = render(SQL_FILES[name].read_text(encoding="utf-8"))
        return re.sub(
            r"\{\{(\w+) (\w+)=(\S+)}}",
            lambda m: f"({load_statement(m[1], **{m[2]: m[3]})})",
            query,
        )

    ctes["result"] = render(sql)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query}\n)" for name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"
