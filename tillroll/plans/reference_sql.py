"""Reference SQL for the jobs whose result can be stated exactly.

Each `sql/<name>.sql` file states, in plain SQL over the warehouse tables
(`pos_lines`, `order_lines`, the masters, ...), what one job returns.  They are
written for DuckDB and serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return (resources.files("tillroll.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
