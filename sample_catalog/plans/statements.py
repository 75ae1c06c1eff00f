"""DuckDB statements that restate what a job returns, one ``<job>.sql`` file per job.

Each statement reads the catalog tables as views named after them
(``records``, ``dictionary`` and so on).  They are an independent statement
of the rules, used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The statement of job ``name``."""
    return (HERE / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """All statements by job name."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
