"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file is a query over the source tables, registered as views
under their own names (``src_orderdetail``, ``src_salesorder``, ...).  The test
suite runs these queries in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
