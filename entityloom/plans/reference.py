"""Reference SQL for jobs whose result plain SQL can state, kept as .sql files in ``sql/``.

Each file is standard SQL over the input tables registered as views under
their names; the tests run it and compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
