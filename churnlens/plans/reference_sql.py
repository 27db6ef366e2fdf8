"""Reference SQL of the queries whose result plain SQL can state.

Each `sql/<query>.sql` file computes what the query of the same name returns,
over views named after the input tables. The tests run it on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL text of query `name`, or None when it has none."""
    path = resources.files("churnlens.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("churnlens.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
