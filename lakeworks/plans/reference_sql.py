"""Reference SQL of the named jobs, for DuckDB over the same tables.

Each file in ``sql/`` states, as plain SQL over the raw tables registered as
views under their own names, what the job of the same name returns with its
default parameters.  Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
