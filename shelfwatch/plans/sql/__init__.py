"""Reference SQL (DuckDB dialect) stating what each store and feed query returns.

Each ``<name>.sql`` file is a self-contained query over views named after the
tables (``book_store``, ``price_store``, ``book_snapshots``, ...). The test
suite runs them in DuckDB and compares the rows with the Spark jobs. DuckDB
must run with ``TimeZone = 'UTC'``.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
