"""Plain SQL statements of what each job returns, for checking the Spark plans.

Each ``sql/<job>.sql`` file is written for DuckDB over the raw tables
registered as views under their own names. They state the result the
simple way (window functions over whole tables, inequality joins, recursive
queries) and so are only meant for small test data.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def statements() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(SQL_DIR.glob("*.sql"))}
