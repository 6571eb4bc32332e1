"""Reference SQL of the jobs, in DuckDB's dialect, one ``<job>.sql`` file per job in ``sql/``.

Each file states what its job returns in the plainest form (lag, rolling
windows, row-by-row joins) over the tables registered as views under their
names, so that comparing it with the job checks the job's distributed plan.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
