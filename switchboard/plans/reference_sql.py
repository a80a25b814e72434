"""Reference SQL: an independent statement of what each fully specified query returns.

Each ``sql/<query>.sql`` file is plain SQL over the tables registered as
views under their own names (DuckDB dialect).  The tests run it on small
tables and compare the result with the Spark query, row for row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every query with a reference statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


REFERENCE_SQL = reference_sql()
