"""Expected-result SQL (DuckDB dialect) stating what some jobs return, one file per job.

Each file reads the input tables as views under their own names.  The tests run
the Spark job and the SQL over the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def load_over(name: str, **results: str) -> str:
    """SQL that reads the results of other jobs as views: each keyword names a view and the job behind it."""
    views = ", ".join(f"{view} AS ({load(job)})" for view, job in results.items())
    return f"WITH {views} SELECT * FROM ({load(name)})"
