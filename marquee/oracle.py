"""Reference SQL of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the plans is DuckDB SQL over the festival
tables registered as views under their own names.  The tests run it next to
the Spark job and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load_oracle_sql() -> dict[str, str]:
    """Read every reference SQL file, keyed by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_oracle_sql()
