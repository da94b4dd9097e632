"""End-to-end jobs.

Each job takes a session and the folder holding the collected tables and
returns a lazy DataFrame; nothing is collected to the driver.  Oracle SQL
files beside these modules state, for DuckDB over the same tables, what a
job returns; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL text stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
