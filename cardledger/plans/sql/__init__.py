"""Reference SQL statements that state what some jobs return, over views named like the tables.

They are written for DuckDB and used to test the Spark jobs against a plain, row-by-row
formulation of the same rules.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
