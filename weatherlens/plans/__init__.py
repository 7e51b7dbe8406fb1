"""Jobs over a folder of the service tables: one function per report or audit.

Reference SQL for many of the jobs lives in ``sql/<job>.sql``: the same
result stated as a DuckDB query over the tables, used to test the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` (tables are referenced by their names)."""
    return (SQL_FOLDER / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))
