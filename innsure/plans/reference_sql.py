"""Reference SQL of the jobs, for checking them against an independent engine.

Each file in ``sql/`` is one query's result written as plain SQL over views
named after the source tables (the DuckDB dialect). Tests run both and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def query(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
