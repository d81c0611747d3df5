"""Jobs of the library, grouped by subject.

Each module holds DataFrame-in, DataFrame-out functions and a ``run_<name>``
loader per job that reads the tables from a folder. A job may have a DuckDB
statement beside it (``<name>.sql``) that states the same result over the
same tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str:
    """The DuckDB statement stored beside the job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def has_duckdb_statement(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
