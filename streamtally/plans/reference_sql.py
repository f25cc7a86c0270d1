"""Reference SQL, one file per result, for checking jobs against DuckDB.

Each file states in plain SQL what a job returns, over the input tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The reference SQL of one result, by file name without ``.sql``."""
    return resources.files("streamtally.plans").joinpath("sql", f"{name}.sql").read_text()
