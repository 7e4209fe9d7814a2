"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` may start its WITH list with the marker ``@data_rows``, which
stands for the common table expressions of ``data_rows.sql``: the read
workbooks, their header row and their data rows, defined from the raw tables
exactly as the reader defines them.
"""

from __future__ import annotations

from importlib import resources

MARKER = "@data_rows"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "data_rows.sql"
    )


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with shared fragments expanded."""
    return _text(name).replace(MARKER, _text("data_rows").strip().rstrip(","))
