"""Reference SQL that states, independently of the Spark code, what a query returns.

Each ``sql/<query>.sql`` file is a DuckDB query over the source tables,
registered as views under their table names.  The tests run both and compare
the results row for row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()
