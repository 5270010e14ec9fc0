"""Plain-SQL statements of what the queries return, over tables named as the sources.

They restate each query with explicit joins (no fan-out collapse, no period
calendar) and integer-cent hours, so that comparing them with the Spark plans
checks the plans' rewrites.  They run on any engine with DuckDB's dialect.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Every query that has a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
