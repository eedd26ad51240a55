"""DuckDB SQL that states what each job returns, for checking the jobs.

Each file in ``sql/`` is named after the job it checks and reads the input
tables as views under their own names.  The SQL follows each definition
directly (correlated lookups, self-joins, window frames), independently of
how the Spark jobs compute the same rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
