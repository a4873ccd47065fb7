"""Plain-SQL statements of what some jobs compute, used to check the Spark plans.

Each statement lives in ``sql/<name>.sql`` beside this module and runs on
DuckDB over the source extracts registered as views under their table
names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = _load()
